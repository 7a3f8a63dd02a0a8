"""Command line: ``python -m delaycast <command> <input folder> [options]``.

Commands:

* ``ingest``  parse every delivered file into the flight table and quarantine
* ``train``   prepare the history, tune and save the three delay models, and
  print the comparison report
* ``score``   score delivered flights with a saved model (``--model``)
* ``train-files``  the same as ``train`` on a folder of csv, bz2 and zip files
* ``score-files``  score such a folder with models of another (``--trained-on``)

Outputs are written below ``spark.checkpoint.dir``.  The command line
starts a local session; on a cluster, call the same library functions from
a submitted job with ``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

import argparse

from delaycast.plans import ingest, modeling, raw_files
from delaycast.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="delaycast", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["ingest", "train", "score", "train-files", "score-files"])
    parser.add_argument("folder", help="folder of input parquet tables, or of flight files")
    parser.add_argument("--trained-on", help="folder of flight files that the models are trained on")
    parser.add_argument("--model", default="lr", choices=modeling.MODEL_NAMES)
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    if args.command == "score-files" and not args.trained_on:
        parser.error("score-files needs --trained-on")
    spark = local_session(args.cores)
    if args.command == "ingest":
        flights = ingest.ingest_flight_directory(spark, args.folder)
        print(f"{flights.count()} flight rows written")
    elif args.command == "train":
        modeling.train_and_compare_delay_models(spark, args.folder).show(truncate=False)
    elif args.command == "train-files":
        raw_files.train_on_files(spark, args.folder).show(truncate=False)
    elif args.command == "score-files":
        scored = raw_files.score_files(spark, args.folder, args.trained_on, args.model)
        print(f"{scored.count()} flights scored with {args.model}")
    else:
        scored = modeling.score_deliveries(spark, args.folder, args.model)
        print(f"{scored.count()} flights scored with {args.model}")


if __name__ == "__main__":
    main()
