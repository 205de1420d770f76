"""Command-line entry point for the corpus jobs: ``python -m barloom.llm``."""

from barloom.cli import main
from barloom.llm import jobs

JOBS = (
    jobs.exact_copies,
    jobs.near_copies,
    jobs.repeated_substrings,
    jobs.repeated_lines,
    jobs.benchmark_overlaps,
    jobs.toxicity_scores,
    jobs.secret_spans,
    jobs.pseudonymized_texts,
    jobs.bpe_round_trip,
    jobs.stored_tokens,
)

if __name__ == "__main__":
    main(offered=JOBS)
