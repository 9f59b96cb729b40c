"""Command-line entry points for the basket file jobs and crash preparation.

    python -m basketry fp-growth <input> <output> <support>
    python -m basketry words <input> <output> <support> [partitions]
    python -m basketry fp-growth-band <input> <output> <support> <upper> <max_len>
    python -m basketry son <input> <output> <support> [chunks]
    python -m basketry sampled <input> <output> <p> <n_p> <support> <relax> [seed]
    python -m basketry small-itemsets <input> <output> <min_count>
    python -m basketry profile <input> <output> <dataset>
    python -m basketry item-frequencies <input> <output>
    python -m basketry prepare <tables_dir> <output>

Inputs are basket text (a folder of text files, or a Parquet table of lines);
outputs are written as text (CSV for the profile). The Spark session comes from
the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from basketry.plans import basket_files, crash


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="basketry", description="Market-basket jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("fp-growth")
    a.add_argument("input"), a.add_argument("output"), a.add_argument("support", type=float)
    a = sub.add_parser("words")
    a.add_argument("input"), a.add_argument("output"), a.add_argument("support", type=float)
    a.add_argument("partitions", type=int, nargs="?")
    a = sub.add_parser("fp-growth-band")
    a.add_argument("input"), a.add_argument("output"), a.add_argument("support", type=float)
    a.add_argument("upper", type=float), a.add_argument("max_len", type=int)
    a = sub.add_parser("son")
    a.add_argument("input"), a.add_argument("output"), a.add_argument("support", type=float)
    a.add_argument("chunks", type=int, nargs="?", default=8)
    a = sub.add_parser("sampled")
    a.add_argument("input"), a.add_argument("output"), a.add_argument("p", type=float)
    a.add_argument("n_p", type=int), a.add_argument("support", type=float), a.add_argument("relax", type=float)
    a.add_argument("seed", type=int, nargs="?", default=42)
    a = sub.add_parser("small-itemsets")
    a.add_argument("input"), a.add_argument("output"), a.add_argument("min_count", type=int)
    a = sub.add_parser("profile")
    a.add_argument("input"), a.add_argument("output"), a.add_argument("dataset")
    a = sub.add_parser("item-frequencies")
    a.add_argument("input"), a.add_argument("output")
    a = sub.add_parser("prepare")
    a.add_argument("tables_dir"), a.add_argument("output")
    a = sub.add_parser("prepare-csv")
    a.add_argument("input"), a.add_argument("ignore_dir"), a.add_argument("output")
    a.add_argument("--releases", type=int, nargs="+", required=True)
    a.add_argument("--tables", nargs="+", default=list(crash.CRASH_TABLES)), a.add_argument("--key", default=crash.KEY)
    a = sub.add_parser("add-release")
    a.add_argument("tables_dir"), a.add_argument("output"), a.add_argument("release", type=int)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"basketry-{args.job}").getOrCreate()
    if args.job == "fp-growth":
        basket_files.run_fp_growth_job(spark, args.input, args.output, args.support)
    elif args.job == "words":
        basket_files.run_word_itemsets_job(spark, args.input, args.output, args.support, args.partitions)
    elif args.job == "fp-growth-band":
        basket_files.run_fp_growth_band_job(spark, args.input, args.output, args.support, args.upper,
                                            args.max_len)
    elif args.job == "son":
        basket_files.run_son_job(spark, args.input, args.output, args.support, args.chunks)
    elif args.job == "sampled":
        basket_files.run_sampled_mining_job(spark, args.input, args.output, args.p, args.n_p, args.support,
                                            args.relax, args.seed)
    elif args.job == "small-itemsets":
        basket_files.run_small_itemsets_job(spark, args.input, args.output, args.min_count)
    elif args.job == "profile":
        basket_files.run_dataset_profile(spark, args.input, args.output, args.dataset)
    elif args.job == "item-frequencies":
        basket_files.run_item_frequency_report(spark, args.input, args.output)
    elif args.job == "prepare":
        crash.prepare_dataset_job(spark, args.tables_dir, args.output)
    elif args.job == "prepare-csv":
        crash.prepare_csv_job(spark, args.input, args.releases, args.tables, args.ignore_dir, args.output, key=args.key)
    elif args.job == "add-release":
        crash.incremental_prepare_job(spark, args.tables_dir, args.output, args.release)


if __name__ == "__main__":
    main()
