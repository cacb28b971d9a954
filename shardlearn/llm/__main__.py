"""Run a corpus job from the command line: ``python -m shardlearn.llm <job> <data_dir>``."""

from shardlearn.cli import main
from shardlearn.llm import jobs

JOBS = (
    jobs.document_quality,
    jobs.document_languages,
    jobs.page_verdicts,
    jobs.near_duplicate_documents,
    jobs.benchmark_overlaps,
    jobs.document_likelihoods,
    jobs.nearest_embeddings,
    jobs.reply_dialogues,
    jobs.token_length_histogram,
    jobs.packed_documents,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
