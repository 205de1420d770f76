"""Run a job from the command line: ``python -m barloom <job> <data_dir> [options]``."""

from barloom.cli import main

if __name__ == "__main__":
    main()
