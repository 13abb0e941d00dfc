"""Start the command line: ``spark-submit run_postlens.py <job> ...``."""

from postlens.cli import main

if __name__ == "__main__":
    main()
