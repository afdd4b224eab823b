"""Jobs that write: each reads the current version of its input tables, computes a
complete new version and switches to it, so readers never see a half-written table
and a stopped job can simply be run again.

Tables live under an output root as versioned folders (``<root>/<table>``); until a
table has a version there, it is read from the input folder of stored tables.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import changes as CH
from shelfmark.operators.factorisation import AlsParams, fit_als, predict_pairs
from shelfmark.operators.knn import errors
from shelfmark.operators.merging import merge_books, removed_ids
from shelfmark.operators.search_index import index_terms, laid_out, search
from shelfmark.operators.topk import ranked_list
from shelfmark.plans import imports as IM
from shelfmark.plans.changes import increment_counts
from shelfmark.plans.hybrid import evaluate_runs
from shelfmark.plans.ratings import refresh_global_ratings
from shelfmark.plans.recommendations import (
    grid_search, random_search, refresh_personal_recommendations, split_ratings)
from shelfmark.plans.recommenders import neighbour_lists, new_reader_lists, recommendation_pages
from shelfmark.plans.similarity import refresh_may_also_like
from shelfmark.plans.subjects import refresh_catalog, refresh_similar_books
from shelfmark.sinks.params import load_parameters, save_parameters
from shelfmark.sinks.versioned import (
    append_version, committed_versions, keep_step, quarantine_rows, read_current,
    switch_together, switches, update_fields, write_version)
from shelfmark.sources import imports as I
from shelfmark.sources import lookups as L
from shelfmark.sources.tables import read_allowlist, read_lines, read_table


def current_table(spark: SparkSession, data_dir: str, out_root: str, name: str) -> DataFrame:
    """The newest committed version under ``out_root``, else the stored table."""
    root = f"{out_root}/{name}"
    if committed_versions(spark, root):
        return read_current(spark, root)
    return read_table(spark, data_dir, name)


def _stamp() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime())


def _publish(df: DataFrame, out_root: str, name: str, suffix: str | None = None) -> str:
    return write_version(df, f"{out_root}/{name}", suffix=suffix)


def _append(current: DataFrame, rows: DataFrame, data_dir: str, out_root: str, name: str,
            suffix: str) -> str:
    """Append rows to a versioned output table; the first time, the stored table becomes
    the table's first version so later appends only add folders."""
    root = f"{out_root}/{name}"
    if not committed_versions(current.sparkSession, root):
        write_version(current, root, suffix="base")
    return append_version(rows.select(*current.columns), root, suffix=suffix)


def refresh_global_ratings_job(spark, data_dir, out_root) -> str:
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    return _publish(refresh_global_ratings(catalog, ratings), out_root, "book_catalog")


def refresh_may_also_like_job(spark, data_dir, out_root) -> str:
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    return _publish(refresh_may_also_like(catalog, ratings), out_root, "book_catalog")


def refresh_similar_books_job(spark, data_dir, out_root) -> str:
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    return _publish(refresh_similar_books(catalog), out_root, "book_catalog")


def nightly_refresh_job(spark, data_dir, out_root) -> str:
    """All three refreshes from one snapshot, written as one catalogue version."""
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    return _publish(refresh_catalog(catalog, ratings), out_root, "book_catalog")


def increment_rate_counts_job(spark, data_dir, out_root) -> str:
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    changes = current_table(spark, data_dir, out_root, "rating_changes")
    new = update_fields(catalog, increment_counts(catalog, changes), "book_id", ["number_of_rates"])
    return _publish(new, out_root, "book_catalog")


def fill_descriptions_job(spark, data_dir, out_root) -> str:
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    found = read_table(spark, data_dir, "volume_descriptions")
    return _publish(L.fill_descriptions(catalog, found), out_root, "book_catalog")


def export_descriptions_job(spark, data_dir, out_root, delimiter: str = "^") -> str:
    """Delimited text export of the single-candidate descriptions."""
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    out = L.export_descriptions(catalog, read_table(spark, data_dir, "volume_descriptions"))
    return write_version(out, f"{out_root}/description_export", file_format="csv",
                         options={"sep": delimiter, "header": "true"})


def import_raw_books_job(spark, data_dir, out_root) -> str:
    """A raw book delivery up to the catalogue: the lines get their subjects and are written
    as UTF-8 text, in order, and that text is imported. Nothing is appended a second time
    for the same delivery. Bad lines are quarantined by their place in the text."""
    run = "raw-books-" + _content_id(spark, data_dir, ["raw_book_lines", "subject_answers"])
    done = [v for v in committed_versions(spark, f"{out_root}/book_catalog") if v.endswith(run)]
    if done:
        return done[-1]
    lines = L.enriched_lines(read_lines(spark, data_dir, "raw_book_lines"),
                             read_table(spark, data_dir, "subject_answers"))
    # the part files of a sorted table are named in its order
    text = write_version(lines.orderBy("file_name", "line_no").select("line"),
                         f"{out_root}/enriched_books", file_format="text", suffix=run)
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    last = catalog.agg(F.max("book_id")).first()[0] or 0
    books = I.import_books(I.read_text_lines(spark, f"{out_root}/enriched_books/{text}"), first_id=last + 1)
    quarantine_rows(books.rejects, f"{out_root}/quarantine/books", run)
    return _append(catalog, IM.new_book_rows(books.rows), data_dir, out_root, "book_catalog", run)


def build_allowlist_job(spark, data_dir, out_root) -> str:
    """The isbns that the raw rating file names often enough, as text with one a line."""
    isbns = I.frequent_isbns(read_lines(spark, data_dir, "rating_lines"))
    return write_version(isbns.select("isbn"), f"{out_root}/isbn_allowlist", file_format="text")


def build_search_index_job(spark, data_dir, out_root) -> str:
    """A new version of the index that answers the searches of the current catalogue."""
    terms = laid_out(index_terms(current_table(spark, data_dir, out_root, "book_catalog")))
    return write_version(terms, f"{out_root}/search_index", partition_by=["field", "part"])


def search_job(spark, data_dir, out_root, field: str, value: str) -> DataFrame:
    """One search of the catalogue through the index."""
    return search(read_current(spark, f"{out_root}/search_index"),
                  current_table(spark, data_dir, out_root, "book_catalog"), field, value)


def _write_lists(readers: DataFrame, lists: DataFrame, out_root: str) -> str:
    """A new readers version with the listed books, in rank order, as personal
    recommendations. Readers without a list keep theirs."""
    new = ranked_list(lists, "user_id", "book_id", name="personal_recommendations")
    return _publish(update_fields(readers, new, "user_id", ["personal_recommendations"]), out_root, "readers")


def recommend_for_new_readers_job(spark, data_dir, out_root) -> str:
    readers = current_table(spark, data_dir, out_root, "readers")
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    return _write_lists(readers, new_reader_lists(ratings, readers), out_root)


def update_neighbour_recommendations_job(spark, data_dir, out_root) -> str:
    readers = current_table(spark, data_dir, out_root, "readers")
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    return _write_lists(readers, neighbour_lists(ratings, readers), out_root)


def fill_recommendation_pages_job(spark, data_dir, out_root) -> str:
    """A full recommendation page for every reader, written as one readers version."""
    readers = current_table(spark, data_dir, out_root, "readers")
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    return _write_lists(readers, recommendation_pages(ratings, readers, catalog), out_root)


def merge_duplicate_books_job(spark, data_dir, out_root) -> str:
    """Merge books with the same isbn in catalogue, ratings and readers, and switch the three
    tables together. A restart goes on after the last finished table."""
    names = ["book_catalog", "book_ratings", "readers"]
    before = [committed_versions(spark, f"{out_root}/{name}")[-1:] for name in names]
    run = "merge-" + hashlib.sha256(repr(before).encode()).hexdigest()[:16]
    catalog, ratings, readers = (current_table(spark, data_dir, out_root, name) for name in names)
    merged = merge_books(catalog, ratings, readers, removed_ids(catalog))
    return switch_together(spark, out_root, {
        name: keep_step(rows, f"{out_root}/{name}", run) for name, rows in zip(names, merged)}, run)


def recover_ratings_job(spark, data_dir, out_root) -> str:
    """Append the delivered ratings whose isbn is only written in another way. Lines that an
    earlier run or the rating import has stored are not stored again."""
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    found = I.recover_ratings(read_lines(spark, data_dir, "rating_lines"), catalog)
    keep_step(found.rejects, f"{out_root}/quarantine/recovered", "recover-" + _content_id(
        spark, data_dir, ["rating_lines"]))
    return _append(ratings, _new_ratings(spark, data_dir, found.rows, ratings), data_dir, out_root,
                   "book_ratings", "recover-ratings")


def enrich_subjects_job(spark, data_dir, out_root) -> str:
    """Enriched book lines as a UTF-8 text folder that the book import reads."""
    lines = L.enrich_subjects(read_lines(spark, data_dir, "raw_book_lines"),
                              read_table(spark, data_dir, "subject_answers"))
    return write_version(lines.select("line"), f"{out_root}/enriched_books", file_format="text")


def apply_changes_job(spark, data_dir, out_root) -> str:
    """Apply the change log to the ratings; quarantine rejected changes."""
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    changes = current_table(spark, data_dir, out_root, "rating_changes")
    quarantine_rows(CH.rejected_changes(changes), f"{out_root}/quarantine/changes", _stamp())
    return _publish(CH.apply_changes(ratings, changes), out_root, "book_ratings")


def update_personal_recommendations_job(spark, data_dir, out_root,
                                        params_path: str | None = None) -> str:
    readers = current_table(spark, data_dir, out_root, "readers")
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    params = load_parameters(spark, params_path) if params_path else AlsParams()
    return _publish(refresh_personal_recommendations(readers, ratings, params), out_root, "readers")


def tune_grid_job(spark, data_dir, out_root, params_path: str) -> DataFrame:
    """Grid search; saves the best candidate as the parameter file and reports the
    refitted best model's test RMSE beside the candidates."""
    current = load_parameters(spark, params_path)
    parts = split_ratings(current_table(spark, data_dir, out_root, "book_ratings"))
    result = grid_search(parts, current)
    best = result.where("best").first()
    params = AlsParams(best["rank"], best["iterations"], best["reg"])
    save_parameters(spark, params_path, params)
    train = parts.where(F.col("part") == "train")
    test = parts.where(F.col("part") == "test")
    model = fit_als(train, params)
    err = errors(test, predict_pairs(model, test.select("user_id", "book_id"))).first()
    print(f"best candidate {best['candidate']}: rank {params.rank}, reg {params.reg}, "
          f"test rmse {err['rmse']}")
    return result


def tune_random_job(spark, data_dir, out_root, params_path: str) -> DataFrame:
    """Random search from the current parameters; saves the best as the parameter file."""
    start = load_parameters(spark, params_path)
    result = random_search(split_ratings(current_table(spark, data_dir, out_root, "book_ratings")), start)
    best = result.where("accepted").orderBy(F.col("step").desc()).first()
    save_parameters(spark, params_path, AlsParams(best["rank"], start.iterations, best["reg"]))
    return result


def import_books_job(spark, data_dir, out_root, mode: str = "reject") -> str:
    """Append the kept books of the book file to the catalogue (ids after the largest
    stored id). In fail mode a bad line raises before anything is written."""
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    last = catalog.agg(F.max("book_id")).first()[0] or 0
    books = I.import_books(read_lines(spark, data_dir, "book_lines"),
                              read_allowlist(spark, data_dir), first_id=last + 1,
                              mode=mode)
    quarantine_rows(books.rejects, f"{out_root}/quarantine/books", _stamp())
    return _append(catalog, IM.new_book_rows(books.rows), data_dir, out_root, "book_catalog",
                   "import-books")


def import_ratings_job(spark, data_dir, out_root, mode: str = "reject") -> str:
    """Append the rating file's rows whose isbn is in the catalogue; rows already
    appended by an earlier run over the same lines are not appended again."""
    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    result = I.import_ratings(read_lines(spark, data_dir, "rating_lines"), catalog, mode=mode)
    quarantine_rows(result.rejects, f"{out_root}/quarantine/ratings", _stamp())
    fresh = _new_ratings(spark, data_dir, result.rows, ratings)
    return _append(ratings, fresh, data_dir, out_root, "book_ratings", "import-ratings")


def import_users_job(spark, data_dir, out_root, mode: str = "reject") -> str:
    """Append the reader file's good lines to the readers table."""
    readers = current_table(spark, data_dir, out_root, "readers")
    result = I.import_users(read_lines(spark, data_dir, "user_lines"), mode=mode)
    quarantine_rows(result.rejects, f"{out_root}/quarantine/users", _stamp())
    return _append(readers, result.rows, data_dir, out_root, "readers", "import-users")


def upsert_readers_job(spark, data_dir, out_root) -> str:
    """Merge the imported readers into the readers table by user id (new version)."""
    readers = current_table(spark, data_dir, out_root, "readers")
    imported = I.import_users(read_lines(spark, data_dir, "user_lines")).rows
    return _publish(I.upsert_readers(readers, imported), out_root, "readers")


def evaluate_hybrid_job(spark, data_dir, out_root) -> DataFrame:
    """The scheduled evaluation; prints the mean RMSE and MAE per measure."""
    ratings = current_table(spark, data_dir, out_root, "book_ratings")
    result = evaluate_runs(ratings, AlsParams()).cache()
    for row in result.where("run = 0").collect():
        print(f"{row['measure']}: mean rmse {row['rmse']:.6f}, mean mae {row['mae']:.6f}")
    return result


def _content_id(spark, data_dir: str, names: list[str]) -> str:
    """Identifies a delivery by the rows of its tables, in any order: other files with the
    same names and sizes are another delivery."""
    parts = []
    for name in names:
        lines = (read_allowlist(spark, data_dir) if name == "isbn_allowlist" else
                 read_lines(spark, data_dir, name) if name.endswith("_lines") else
                 read_table(spark, data_dir, name))
        parts.append(str(lines.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)"))).first()))
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def _new_ratings(spark, data_dir: str, imported: DataFrame, ratings: DataFrame) -> DataFrame:
    """Imported ratings that are not stored yet. The delivery is part of their ids, so a
    second file of the same name is imported in full and a repeated run adds nothing."""
    delivery = _content_id(spark, data_dir, ["rating_lines"])
    return imported.select(
        F.concat(F.lit(f"{delivery}:"), "rating_id").alias("rating_id"), "user_id", "book_id",
        "rate").join(ratings.select("rating_id"), "rating_id", "left_anti")


def full_import_job(spark, data_dir, out_root) -> DataFrame:
    """Import books, then ratings, then readers, appending to the current tables.

    Each table switch carries the run id of the input, so a rerun after a stop skips
    the tables already switched and never appends the same lines twice. Bad lines go
    to ``quarantine/<table>`` tagged with the run id. Returns how many rows this run has
    appended, and the rejected and skipped lines of the input."""
    run = "import-" + _content_id(
        spark, data_dir, ["book_lines", "isbn_allowlist", "rating_lines", "user_lines"])
    written = {"books": 0, "ratings": 0, "users": 0}

    def done(table: str) -> bool:
        return any(v.endswith(run) for v in committed_versions(spark, f"{out_root}/{table}"))

    catalog = current_table(spark, data_dir, out_root, "book_catalog")
    if not done("book_catalog"):
        last = catalog.agg(F.max("book_id")).first()[0] or 0
        books = I.import_books(read_lines(spark, data_dir, "book_lines"),
                                  read_allowlist(spark, data_dir), first_id=last + 1)
        quarantine_rows(books.rejects, f"{out_root}/quarantine/books", run)
        _append(catalog, IM.new_book_rows(books.rows), data_dir, out_root, "book_catalog", run)
        written["books"] = books.rows.count()
        catalog = current_table(spark, data_dir, out_root, "book_catalog")
    if not done("book_ratings"):
        ratings = current_table(spark, data_dir, out_root, "book_ratings")
        result = I.import_ratings(read_lines(spark, data_dir, "rating_lines"), catalog)
        quarantine_rows(result.rejects, f"{out_root}/quarantine/ratings", run)
        fresh = _new_ratings(spark, data_dir, result.rows, ratings)
        _append(ratings, fresh, data_dir, out_root, "book_ratings", run)
        written["ratings"] = fresh.count()
    if not done("readers"):
        readers = current_table(spark, data_dir, out_root, "readers")
        result = I.import_users(read_lines(spark, data_dir, "user_lines"))
        quarantine_rows(result.rejects, f"{out_root}/quarantine/users", run)
        _append(readers, result.rows.select(*readers.columns), data_dir, out_root, "readers", run)
        written["users"] = result.rows.count()
    appended = F.create_map(*[F.lit(x) for item in written.items() for x in item])
    return IM.full_import(spark, data_dir).withColumn(
        "written", appended[F.col("table_name")].cast("bigint"))


def _day_changes(current: DataFrame, rows: DataFrame) -> DataFrame:
    return current.unionByName(rows.select(*current.columns))


def daily_update_job(spark, data_dir, out_root, params: AlsParams = AlsParams()) -> str:
    """The service day: import the delivery, apply the rating changes, refresh the catalogue
    and the readers' recommendations, then switch catalogue, ratings and readers together.

    Every step is kept in a folder named after the content of the delivery. A restart goes on
    after the last finished step, and a delivery that has been switched is not used again."""
    run = "day-" + _content_id(spark, data_dir, [
        "book_lines", "isbn_allowlist", "rating_lines", "user_lines", "rating_changes"])
    done = [name for name in switches(spark, out_root) if name.startswith(run)]
    if done:
        return done[-1]

    def step(table: str, name: str, rows: DataFrame) -> tuple[DataFrame, str]:
        folder = keep_step(rows, f"{out_root}/{table}", f"{run}-{name}")
        return spark.read.schema(rows.schema).parquet(f"{out_root}/{table}/{folder}"), folder

    stored = {name: current_table(spark, data_dir, out_root, name)
              for name in ("book_catalog", "book_ratings", "readers")}
    delivery = IM.import_delivery(spark, data_dir, stored["book_catalog"])
    changes = read_table(spark, data_dir, "rating_changes")
    books, _ = step("book_catalog", "imported", IM.new_book_rows(delivery["books"].rows))
    catalog = _day_changes(stored["book_catalog"], books)
    fresh = _new_ratings(spark, data_dir, delivery["ratings"].rows, stored["book_ratings"])
    ratings, ratings_folder = step("book_ratings", "changed", CH.apply_changes(
        _day_changes(stored["book_ratings"], fresh), changes))
    _, catalog_folder = step("book_catalog", "refreshed", refresh_catalog(catalog, ratings))
    readers = _day_changes(stored["readers"], delivery["users"].rows)
    _, readers_folder = step("readers", "refreshed", refresh_personal_recommendations(readers, ratings, params))
    # a quarantine folder of its own for each run, so a restart adds nothing to it
    for name, rejects in (*((n, d.rejects) for n, d in delivery.items()), ("changes", CH.rejected_changes(changes))):
        keep_step(rejects, f"{out_root}/quarantine/day/{name}", run)
    return switch_together(spark, out_root, {
        "book_catalog": catalog_folder, "book_ratings": ratings_folder, "readers": readers_folder}, run)
