"""Command-line jobs, for ``spark-submit`` or ``python -m tabular_insights``.

    explore   <passengers .parquet or .csv> <output folder>
    train     <passengers .parquet or .csv> <model folder>
    score     <model folder> <passengers to score .parquet or .csv> <output folder> [--stats train|batch]
    evaluate  <labels .parquet or .csv> <predictions folder or table> [--format csv|parquet]
    ingest    <landed lines .parquet> <labelled root> <unlabelled root> <quarantine folder>

The session comes from the submitting environment; output folders are replaced.
"""

from __future__ import annotations

import argparse
import sys

from tabular_insights.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabular_insights")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("explore")
    p.add_argument("passengers")
    p.add_argument("output")
    p = sub.add_parser("train")
    p.add_argument("passengers")
    p.add_argument("model")
    p = sub.add_parser("score")
    p.add_argument("model")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--stats", choices=["batch", "train"], default="train")
    p = sub.add_parser("evaluate")
    p.add_argument("labels")
    p.add_argument("predictions")
    p.add_argument("--format", choices=["csv", "parquet"], default="csv")
    p = sub.add_parser("ingest")
    p.add_argument("landing")
    p.add_argument("labelled_root")
    p.add_argument("unlabelled_root")
    p.add_argument("quarantine")
    args = parser.parse_args(argv)

    spark = get_session()
    if args.job == "explore":
        from tabular_insights.plans.explore import explore, stack

        from tabular_insights.plans.exchange import read_passenger_file

        frames = [stack(name, df) for name, df in explore(read_passenger_file(spark, args.passengers)).items()]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        out.write.mode("overwrite").parquet(args.output)
    elif args.job == "train":
        from tabular_insights.operators.model import coefficient_table
        from tabular_insights.plans.modelling import train_model

        model = train_model(spark, args.model, args.passengers)
        coefficient_table(spark, model.pipeline).show(truncate=False)
    elif args.job == "score":
        from tabular_insights.plans.modelling import score_table

        score_table(spark, args.model, args.input, args.output, args.stats)
    elif args.job == "evaluate":
        from tabular_insights.plans.scoring_runs import evaluate_prediction_folder

        evaluate_prediction_folder(spark, args.labels, args.predictions, fmt=args.format).show(truncate=False)
    elif args.job == "ingest":
        from tabular_insights.plans.manifests import ingest_manifests

        ingest_manifests(spark, args.landing, args.labelled_root, args.unlabelled_root, args.quarantine)
    return 0


if __name__ == "__main__":
    sys.exit(main())
