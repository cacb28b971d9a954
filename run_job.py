"""Entry point for ``spark-submit``: ``spark-submit run_job.py <job> <data_dir>``."""

from shardlearn.cli import main

if __name__ == "__main__":
    main()
