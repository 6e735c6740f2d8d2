"""List the corpus jobs, or run one: ``python -m barmill.llm [name data_dir]``."""

from barmill.jobs import main

if __name__ == "__main__":
    main(packages=["llm"])
