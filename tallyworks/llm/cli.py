"""Run one corpus operator from the command line: ``python -m tallyworks.llm JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from tallyworks.llm import queries
from tallyworks.session import build_session

JOBS = {
    "quality_rules": queries.quality_rules,
    "license_scan": queries.license_scan,
    "repeated_passages": queries.repeated_passages,
    "repeated_lines": queries.repeated_lines,
    "periodic_runs": queries.periodic_runs,
    "near_duplicates": queries.near_duplicates,
    "benchmark_contamination": queries.benchmark_contamination,
    "language_id": queries.language_id,
    "source_mix": queries.source_mix,
    "token_counts": queries.token_counts,
    "packed_tokens": queries.packed_tokens,
    "hard_negatives": queries.hard_negatives,
    "warc_capture_index": queries.warc_capture_index,
    "crawl_index": queries.crawl_index,
}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    if args.tokenizer_dir and "tokenizer_dir" not in job_params:
        parser.error(f"{args.job} does not take --tokenizer-dir")
    job_kwargs = {
        name: getattr(args, name)
        for name in ("output_dir", "tokenizer_dir")
        if name in job_params
    }

    spark = build_session(args.master, dict(args.conf))
    output_path = f"{args.output_dir}/results/{args.job}"
    job(spark, args.data_dir, **job_kwargs).write.parquet(output_path)
    spark.read.parquet(output_path).show()


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tallyworks.llm",
        description="Run one job and store its result as OUTPUT_DIR/results/JOB, which must not exist yet.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder of input tables, or of a crawl's archives",
    )
    parser.add_argument(
        "output_dir",
        metavar="OUTPUT_DIR",
        help="where results, token files and archives are stored",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting; repeatable",
    )
    parser.add_argument(
        "--tokenizer-dir",
        help="the folder of vocabulary files; TOKENIZER_DIR by default",
    )
    return parser
