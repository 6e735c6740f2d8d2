"""List the jobs over a data folder, or run one: ``python -m barmill.jobs [name data_dir]``."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barmill.session import build_session

MARKET_PACKAGES = (
    "analytics",
    "indicators",
    "models",
    "plans",
    "quality",
    "sources",
    "streaming",
    "warehouse",
)


def discover_queries(
    packages: Sequence[str] = MARKET_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    jobs = {}
    for package in packages:
        module = importlib.import_module(f"barmill.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return jobs


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = MARKET_PACKAGES
) -> None:
    """Run the named job, or list the jobs with their descriptions if no name is given."""
    jobs = discover_queries(packages)
    parser = argparse.ArgumentParser(prog="barmill.jobs", description=__doc__)
    parser.add_argument("name", nargs="?", choices=jobs, metavar="name")
    parser.add_argument(
        "data_dir", nargs="?", default=".", help="the folder of input tables"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; default: show its start"
    )
    args = parser.parse_args(argv)
    if not args.name:
        for name, job in jobs.items():
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return
    result = jobs[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
