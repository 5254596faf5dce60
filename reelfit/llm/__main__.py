"""Run a corpus job and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from reelfit.llm import jobs
from reelfit.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the job, rejecting options it doesn't support."""
    parser = argparse.ArgumentParser(prog="python -m reelfit.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of input tables")
    parser.add_argument("result_dir", help="new folder for the result")
    parser.add_argument("--tokenizer-dir", help="folder of tokenizer files")
    parser.add_argument("--cache-dir", help="cache of token counts to use and extend")
    parser.add_argument("--shard-dir", help="new folder for token files")
    options = {
        name: value for name, value in vars(parser.parse_args(argv)).items() if value
    }
    job = JOBS[options.pop("job")]
    result_dir = options.pop("result_dir")
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{job.__name__} takes no --{name.replace('_', '-')}")
    job(build_session(), **options).write.parquet(result_dir)


if __name__ == "__main__":
    main()
