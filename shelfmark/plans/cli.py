"""Command-line entry point for every job.

    python -m shelfmark.plans.cli JOB --data DIR --out DIR [--params PATH] [--master URL]

``--data`` holds the stored tables (``<name>.parquet``); ``--out`` is the root of the
versioned output tables, quarantine folders and streaming checkpoints. On a cluster,
submit with ``spark-submit`` and set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse

from shelfmark.plans import jobs, streams
from shelfmark.session import build_session
from shelfmark.sinks.bucketed import current_versions
from shelfmark.sources.tables import read_ratings
from shelfmark.streaming import changes as ST

BATCH_JOBS = {
    "refresh-global-ratings": jobs.refresh_global_ratings_job,
    "refresh-may-also-like": jobs.refresh_may_also_like_job,
    "refresh-similar-books": jobs.refresh_similar_books_job,
    "nightly-refresh": jobs.nightly_refresh_job,
    "increment-rate-counts": jobs.increment_rate_counts_job,
    "fill-descriptions": jobs.fill_descriptions_job,
    "export-descriptions": jobs.export_descriptions_job,
    "enrich-subjects": jobs.enrich_subjects_job,
    "apply-changes": jobs.apply_changes_job,
    "full-import": jobs.full_import_job,
    "upsert-readers": jobs.upsert_readers_job,
    "evaluate-hybrid": jobs.evaluate_hybrid_job,
    "daily-update": jobs.daily_update_job,
    "import-raw-books": jobs.import_raw_books_job,
    "build-allowlist": jobs.build_allowlist_job,
    "build-search-index": jobs.build_search_index_job,
    "recommend-for-new-readers": jobs.recommend_for_new_readers_job,
    "update-neighbour-recommendations": jobs.update_neighbour_recommendations_job,
    "fill-recommendation-pages": jobs.fill_recommendation_pages_job,
    "merge-duplicate-books": jobs.merge_duplicate_books_job,
    "recover-ratings": jobs.recover_ratings_job,
}
IMPORT_JOBS = {
    "import-books": jobs.import_books_job,
    "import-ratings": jobs.import_ratings_job,
    "import-users": jobs.import_users_job,
}
STREAM_JOBS = ["stream-dedupe", "stream-totals", "stream-hourly", "stream-apply"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfmark")
    parser.add_argument("job", choices=[*BATCH_JOBS, *IMPORT_JOBS,
                                        "update-personal-recommendations", "search", "tune-grid",
                                        "tune-random", *STREAM_JOBS])
    parser.add_argument("--data", required=True, help="folder of stored tables")
    parser.add_argument("--out", required=True, help="root of output tables and checkpoints")
    parser.add_argument("--params", help="parameter file of the factorisation")
    parser.add_argument("--master", help="Spark master when not given by spark-submit")
    parser.add_argument("--every", help="streaming jobs: trigger interval such as '1 minute' "
                        "(default: consume what is available, then stop)")
    parser.add_argument("--mode", choices=["reject", "fail"], default="reject",
                        help="imports: quarantine bad lines, or fail before writing")
    parser.add_argument("--field", default="TITLE", help="search: ID, ISBN, AUTHOR, PUBLISHER, "
                        "YEAR, SUBJECT or TITLE")
    parser.add_argument("--value", default="", help="search: the value to find")
    args = parser.parse_args(argv)
    spark = build_session(f"shelfmark-{args.job}", master=args.master)
    params = args.params or f"{args.out}/als_params"
    if args.job in BATCH_JOBS:
        result = BATCH_JOBS[args.job](spark, args.data, args.out)
    elif args.job in IMPORT_JOBS:
        result = IMPORT_JOBS[args.job](spark, args.data, args.out, args.mode)
    elif args.job == "search":
        result = jobs.search_job(spark, args.data, args.out, args.field, args.value)
    elif args.job == "tune-random":
        result = jobs.tune_random_job(spark, args.data, args.out, params)
    elif args.job == "update-personal-recommendations":
        result = jobs.update_personal_recommendations_job(spark, args.data, args.out, args.params)
    elif args.job == "tune-grid":
        result = jobs.tune_grid_job(spark, args.data, args.out, params)
    else:
        source = streams.change_source(spark, args.data)
        paths = ST.StreamPaths(f"{args.out}/{args.job}")
        if args.job == "stream-dedupe":
            result = ST.run_dedupe(source, paths, args.every)
        elif args.job == "stream-totals":
            result = ST.run_book_totals(source, paths, args.every)
        elif args.job == "stream-hourly":
            result = ST.run_hourly_activity(source, paths, args.every)
        else:
            ratings_root = paths.table("ratings")
            if not current_versions(spark, ratings_root):
                ST.load_bucketed_ratings(read_ratings(spark, args.data), ratings_root)
            result = ST.run_apply_changes(source, ratings_root, paths, args.every)
    if hasattr(result, "show"):
        result.show(50, truncate=False)
    else:
        print(result)


if __name__ == "__main__":
    main()
