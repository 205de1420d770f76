"""Linear and boosted-tree models that predict the label, and the jobs that train, save and score them."""
