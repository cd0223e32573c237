"""Command line: ``python -m collocate <command> ...``, or ``spark-submit collocate/__main__.py``
with the package shipped in ``--py-files``.

Commands
--------
``analyze``  score a raw-record corpus, then write the top-k report and the
             F-measure report (the full cluster job)
``score``    the three scoring steps only
``step``     one step alone: ``count``, ``attach`` or ``score``
``resume``   finish a stopped scoring run from its stored stages

Inputs are Parquet tables: ``--lines`` (``record_key, value``), optionally
``--stop`` (``word``; Spark ML's English stop list otherwise) and, for
``analyze``, ``--gold`` (``entry, related``).  Output
goes under ``--out``.  ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from collocate.operators import evaluation, ranking
from collocate.plans import pipeline as pl
from collocate.plans.jobs import parse_k
from collocate.session import build_session
from collocate.sources import reports
from collocate.sources.lexicon import default_stop_words, load_gold_pairs, read_stop_words
from collocate.sources.records import read_record_table, read_sequence_lines


def _lines(spark, args):
    if args.sequence_file:
        return read_sequence_lines(spark, args.lines)
    return read_record_table(spark, args.lines)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="collocate", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["analyze", "score", "step", "resume"])
    parser.add_argument("--lines", required=True, help="raw records (Parquet or SequenceFile)")
    parser.add_argument("--sequence-file", action="store_true",
                        help="read --lines as a SequenceFile of (LongWritable, Text)")
    parser.add_argument("--stop", help="stop-word table (Parquet); default: Spark ML's English list")
    parser.add_argument("--gold", help="labelled pairs (Parquet), for analyze")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--k", default="10", help="pairs per decade in the top-k report")
    parser.add_argument("--counts", help="folder of the counting step, for the steps attach and score (default: --out)")
    parser.add_argument("--attached", help="folder of the step attach, for the step score (default: --out)")
    parser.add_argument("--step", choices=["count", "attach", "score"], help="for the step command")
    parser.add_argument("--min-year", type=int, default=1900)
    args = parser.parse_args(argv)

    k = parse_k(args.k)
    spark = build_session()
    under = lambda folder: pl.Stages((folder or args.out).rstrip("/") + "/stages")
    stages = under(args.out)
    stop = read_stop_words(spark, args.stop) if args.stop else default_stop_words()
    if args.command == "step":
        if args.step == "count":
            pl.extract_pair_counts(_lines(spark, args), stop, stages, args.min_year)
        elif args.step == "attach":
            pl.attach_word_counts(spark, under(args.counts), output=stages)
        else:
            pl.calc_pmi(spark, under(args.counts), attached=under(args.attached), output=stages)
        return 0
    if args.command == "resume":
        pl.resume_scoring(_lines(spark, args), stop, stages, args.min_year)
        return 0
    pl.score_corpus(_lines(spark, args), stop, stages, args.min_year)
    if args.command == "analyze":
        scores = reports.read_scores(spark, stages.score_lines)
        reports.write_top_pairs(ranking.top_k_per_decade(scores, k), f"{args.out}/top_pairs")
        if args.gold:
            gold = load_gold_pairs(spark.read.parquet(args.gold))
            reports.write_f_curve(evaluation.f_curve(scores, gold), f"{args.out}/f_measure")
    return 0


if __name__ == "__main__":
    sys.exit(main())
