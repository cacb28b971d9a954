"""Entry point for ``python -m shardlearn <job> <data_dir>``."""

from shardlearn.cli import main

if __name__ == "__main__":
    main()
