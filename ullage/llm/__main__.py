"""Run a corpus job with `python -m ullage.llm`."""

from ullage.catalog import get_module_jobs
from ullage.cli import main
from ullage.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
