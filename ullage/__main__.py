"""Run a job with `python -m ullage`, or by passing this file to `spark-submit`."""

from ullage.cli import main

if __name__ == "__main__":
    main()
