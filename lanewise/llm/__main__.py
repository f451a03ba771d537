"""``python -m lanewise.llm JOB FOLDER`` runs one of the corpus reports."""

from lanewise import catalog, cli
from lanewise.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=catalog.discover_jobs(jobs))
