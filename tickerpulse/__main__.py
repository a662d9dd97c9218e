"""Command line: run the daily ranking, a backfill or the staged run.

    python -m tickerpulse rank --tables DIR --as-of 2026-12-31T00:00:00Z --out OUT [--model]
    python -m tickerpulse backfill --tables DIR --first 2026-12-01 --last 2026-12-31 --out OUT [--model]
    python -m tickerpulse staged --tables DIR --as-of 2026-12-31T00:00:00Z --work WORK [--model]

Results are written as Parquet to OUT (one partition per day for a backfill).
State that jobs keep between runs goes under --work, or under the session's
spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse

from tickerpulse.plans import ranking_jobs, staged
from tickerpulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("rank", "backfill", "staged"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding the input tables")
        p.add_argument("--model", action="store_true", help="label with the trained classifier")
        p.add_argument("--model-path", help="folder of a saved classifier")
        p.add_argument("--checkpoint-dir", help="shared folder for job state, if the session names none")
        if name == "backfill":
            p.add_argument("--first", help="first UTC day (default: first day with posts)")
            p.add_argument("--last", help="last UTC day (default: last day with posts)")
        else:
            p.add_argument("--as-of", help="run time, UTC (default: 00:00 of the newest post's day)")
        if name == "staged":
            p.add_argument("--work", required=True, help="folder for topics, offsets, snapshot and tables")
        else:
            p.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)

    spark = build_session("tickerpulse", checkpoint_dir=args.checkpoint_dir)
    use_model = args.model or bool(args.model_path)
    if args.command == "rank":
        job = ranking_jobs.sentiment_ranking if use_model else ranking_jobs.lexicon_sentiment_ranking
        kwargs = {"model_path": args.model_path} if use_model else {}
        job(spark, args.tables, as_of=args.as_of, **kwargs).write.mode("overwrite").parquet(args.out)
    elif args.command == "backfill":
        if use_model:
            ranking_jobs.daily_sentiment_backfill(spark, args.tables, args.first, args.last,
                                                  model_path=args.model_path, output_path=args.out)
        else:
            ranking_jobs.daily_lexicon_backfill(spark, args.tables, args.first, args.last, output_path=args.out)
    else:
        if use_model:
            rows = staged.staged_sentiment_ranking(spark, args.tables, args.as_of, model_path=args.model_path,
                                                   work_dir=args.work)
        else:
            rows = staged.staged_lexicon_ranking(spark, args.tables, args.as_of, work_dir=args.work)
        rows.show(truncate=False)


if __name__ == "__main__":
    main()
