"""File-to-file jobs: read CSV exports, run an analysis, write the results.

Each job reads its inputs as CSV exports (header row, quoted cells spanning
lines, doubled quotes; strings unless a schema is given), runs one analysis
from :mod:`patentlens.plans`, and writes the result from the executors -- JSON
Lines, CSV or text -- into ``output_dir``.  When no ``output_dir`` is given, a
new folder under the session's checkpoint root is used.  Jobs never delete
existing data: most fail when their output is there already; those that are
run regularly into one folder put each further run into a folder of its own
below it, ``run-2``, ``run-3`` and so on.

Each job returns its main result as a DataFrame read back from what it wrote
(or, for the text report, the report lines).

Every job also runs from the command line, for example::

    python -m patentlens.jobs weighted-search DETAIL_CSV OUTPUT_DIR \\
        --word-a cache --weight-a 2.0 --word-b coherency --weight-b 1.0
    python -m patentlens.jobs rpc-class-count GOV_CSV ORG_CSV OUTPUT_DIR

``python -m patentlens.jobs --help`` lists the jobs.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentlens.plans import classification as cls
from patentlens.plans import gov_interest as gi
from patentlens.plans import owner_fields as of
from patentlens.plans import owners as ow
from patentlens.plans.keyword_lists import typical_pairs
from patentlens.plans.owner_names import main_owner_names
from patentlens.plans.passages import closest_passages
from patentlens.plans import portfolio as pf
from patentlens.plans import quality
from patentlens.plans import search_index as si
from patentlens.plans import text as tx
from patentlens.plans import themes as th
from patentlens.plans.topics import patent_topics
from patentlens.session import free_folder, local_session, new_work_dir, saved
from patentlens.sources.csv import declare_csv_view, read_csv_export, read_folder_by_header, write_csv
from patentlens.sources.json import json_records, read_json_lines, write_json_lines
from patentlens.sources.keywords import read_keyword_files
from patentlens.sources.tables import REQUIRED_COLUMNS
from patentlens.sources.versions import current_version, new_version, publish, published_versions

Schemas = dict[str, StructType] | None


def _out(spark: SparkSession, output_dir: str | None, label: str) -> str:
    return output_dir.rstrip("/") if output_dir else new_work_dir(spark, label)


def _csv(spark: SparkSession, path: str, table: str, schemas: Schemas = None, required: Sequence[str] | None = None):
    schema = (schemas or {}).get(table)
    need = REQUIRED_COLUMNS.get(table, ()) if required is None else required
    return read_csv_export(spark, path, required=need, schema=schema)


def _staged(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    """Parse an export once into Parquet under the job's folder and read that instead.

    Multi-line CSV cannot be split, so each file is parsed by one task; a
    job that uses an input for several outputs parses it once here, and
    every output then reads a splittable, column-pruned copy.  The written
    copy also cuts the lineage back to the CSV parse.
    """
    path = f"{out}/_staged/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _json_result(spark: SparkSession, df: DataFrame, path: str, *order) -> DataFrame:
    """Write ``df`` as JSON Lines and return it read back (same schema, re-sorted)."""
    write_json_lines(df, path)
    back = read_json_lines(spark, path, df.schema)
    return back.orderBy(*order) if order else back


def assignee_cpc_profile_job(
    spark: SparkSession, assignee_csv: str, cpc_csv: str, output_dir: str | None = None,
    name: str | None = "Norvale Limited", schemas: Schemas = None,
) -> DataFrame:
    """Joined assignee x CPC rows per CPC group for one company (or all, ``name=None``), as JSON."""
    out = _out(spark, output_dir, "assignee-cpc-profile")
    counts = pf.assignee_cpc_counts(_csv(spark, assignee_csv, "assignee", schemas), _csv(spark, cpc_csv, "cpc", schemas), name)
    return _json_result(spark, counts, f"{out}/cpc_counts", F.desc("count"), F.asc_nulls_first("cpc_group"))


def all_assignees_cpc_profile_job(
    spark: SparkSession, assignee_csv: str, cpc_csv: str, output_dir: str | None = None, schemas: Schemas = None
) -> DataFrame:
    """Joined assignee x CPC rows per CPC group over all owners, as JSON."""
    return assignee_cpc_profile_job(spark, assignee_csv, cpc_csv, output_dir, None, schemas)


def assignee_patents_before_job(
    spark: SparkSession, assignee_csv: str, patent_csv: str, output_dir: str | None = None,
    name: str = "Norvale Limited", cutoff: int = 2005, schemas: Schemas = None,
) -> DataFrame:
    """A company's full owner x patent records granted before ``cutoff``, newest first, as JSON."""
    out = _out(spark, output_dir, "assignee-patents-before")
    rows = pf.assignee_patents_before(
        _csv(spark, assignee_csv, "assignee", schemas), _csv(spark, patent_csv, "patent", schemas), name, cutoff
    )
    return _json_result(spark, rows, f"{out}/patents", F.desc("patent_date"))


# The SQL form: views over the two exports, the cutoff year bound as a parameter.
PATENTS_BEFORE_SQL = r"""
SELECT a.patent_id, a.disambig_assignee_organization, p.patent_date,
       year(CASE WHEN trim(p.patent_date) RLIKE '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\\z'
                 THEN try_to_date(trim(p.patent_date), 'yyyy-M-d') END) AS year
FROM assignee_export a JOIN patent_export p ON a.patent_id = p.patent_id
WHERE contains(a.disambig_assignee_organization, :name)
"""


def assignee_patents_before_sql_job(
    spark: SparkSession, assignee_csv: str, patent_csv: str, output_dir: str | None = None,
    name: str = "Norvale Limited", cutoff: int = 2005,
) -> DataFrame:
    """SQL-view form of the before-cutoff listing: id, owner and date, plus a per-year nesting.

    Both exports are declared as SQL views; the selection runs as
    parameterised SQL.  The flat rows and the rows nested per year (as in
    :func:`patentlens.plans.portfolio.assignee_patents_by_year`) are both
    written as JSON; the flat rows are returned.
    """
    out = _out(spark, output_dir, "assignee-patents-before-sql")
    assignee = declare_csv_view(spark, "assignee_export", assignee_csv)
    patent = declare_csv_view(spark, "patent_export", patent_csv)
    rows = spark.sql(PATENTS_BEFORE_SQL, args={"name": name}).where(F.col("year") < cutoff)
    flat = rows.select("patent_id", "disambig_assignee_organization", "patent_date")
    write_json_lines(pf.assignee_patents_by_year(assignee, patent, name, cutoff), f"{out}/by_year")
    return _json_result(spark, flat.orderBy(F.desc("patent_date")), f"{out}/patents", F.desc("patent_date"))


def ipc_top_cpc_job(
    spark: SparkSession, assignee_csv: str, cpc_csv: str, ipc_csv: str, output_dir: str | None = None,
    name: str = "Norvale Limited", k: int = 5,
) -> DataFrame:
    """For one company's patents, the top CPC groups per IPC code, as nested JSON."""
    out = _out(spark, output_dir, "ipc-top-cpc")
    patents = cls.company_patents(_csv(spark, assignee_csv, "assignee"), name)
    top = cls.ipc_top_cpc(_csv(spark, cpc_csv, "cpc"), _csv(spark, ipc_csv, "ipc"), k, patents)
    return _json_result(spark, top, f"{out}/ipc_top_cpc", F.asc_nulls_first("IPC_number"))


def year_top_cpc_job(
    spark: SparkSession, patent_csv: str, cpc_csv: str, output_dir: str | None = None,
    lo: int = 2002, hi: int = 2005, k: int = 5,
) -> DataFrame:
    """The top CPC groups per grant year in lo..hi, as nested JSON."""
    out = _out(spark, output_dir, "year-top-cpc")
    top = cls.year_top_cpc(_csv(spark, patent_csv, "patent"), _csv(spark, cpc_csv, "cpc"), lo, hi, k)
    return _json_result(spark, top, f"{out}/year_top_cpc", "year")


def competitor_field_report_job(
    spark: SparkSession, assignee_csv: str, cpc_csv: str, patent_csv: str, output_dir: str | None = None,
    names: Sequence[str] = ("Norvale Limited", "Veyralux", "Halvergate Semiconductor LLC"),
    group: str = "G06F12/0815", labels: Sequence[str] | None = None,
) -> DataFrame:
    """Competitor report lines, saved as one text file; returns ``line_no, line``."""
    out = _out(spark, output_dir, "competitor-report")
    a, c, p = (_csv(spark, assignee_csv, "assignee"), _csv(spark, cpc_csv, "cpc"), _csv(spark, patent_csv, "patent"))
    report = pf.competitor_report(None, pf.competitor_counts_by_year(a, c, p, names, group), names, labels)
    report = saved(report)
    # The report has a handful of lines per company: one ordered file.
    report.orderBy("line_no").select("line").coalesce(1).write.text(f"{out}/report")
    return report


def rpc_class_count_job(
    spark: SparkSession, gov_csv: str, org_csv: str, output_dir: str | None = None
) -> DataFrame:
    """Joined government-interest rows per class code, saved as CSV with a header."""
    out = free_folder(spark, _out(spark, output_dir, "rpc-class-count"))
    counts = gi.class_counts(_csv(spark, gov_csv, "gov_interest"), _csv(spark, org_csv, "gov_interest_org"))
    path = write_csv(counts, f"{out}/class_counts")
    back = read_csv_export(spark, path, schema=counts.schema)
    return back.orderBy(F.desc("count"), F.asc_nulls_first("rpc_num"))


def gov_interest_text_mining_job(
    spark: SparkSession, gov_csv: str, org_csv: str, keyword_files: str, output_dir: str | None = None,
    code: str = "R01A02", pair_list: str = "R01A01", terms: Sequence[str] = ("cache", "coherency"),
) -> DataFrame:
    """Mine government-interest text; every result is written, word counts are returned.

    Writes class counts (CSV), class flags and the flagged subset, keyword
    pair counts of ``pair_list``, the term co-occurrence count, word counts
    without stop words and within class ``code`` (JSON).  NULL text is
    simply left out of the combined text, so it never stops the job.
    """
    out = free_folder(spark, _out(spark, output_dir, "gov-interest-text-mining"))
    gov = _staged(spark, _csv(spark, gov_csv, "gov_interest"), out, "gov_interest")
    org = _staged(spark, _csv(spark, org_csv, "gov_interest_org"), out, "gov_interest_org")
    lines = read_keyword_files(spark, keyword_files)
    write_csv(gi.class_counts(gov, org), f"{out}/class_counts")
    write_json_lines(gi.class_flag(gov, org, code), f"{out}/class_flag")
    write_json_lines(gi.class_flag(gov, org, code, only_flagged=True), f"{out}/class_flag_only")
    write_json_lines(tx.pair_counts_all(gov, org, lines, pair_list), f"{out}/pair_counts")
    write_json_lines(gi.term_cooccurrence_count(gov, org, terms), f"{out}/term_count")
    write_json_lines(tx.gov_word_counts(gov, org, code=code), f"{out}/class_word_counts")
    counts = _json_result(spark, tx.gov_word_counts(gov, org), f"{out}/word_counts", F.desc("count"), "value")
    write_json_lines(counts.where(~F.col("value").isin(list(tx.STOP_WORDS))), f"{out}/word_counts_no_stopwords")
    return counts


def rpc_keyword_pair_job(
    spark: SparkSession, gov_csv: str, org_csv: str, keyword_files: str, output_dir: str | None = None,
    code: str = "R01A02", list_name: str = "R01A02",
) -> DataFrame:
    """Both-word pair counts of one list within one class; also the class row and matched pair numbers."""
    out = _out(spark, output_dir, "rpc-keyword-pair")
    gov = _staged(spark, _csv(spark, gov_csv, "gov_interest"), out, "gov_interest")
    org = _csv(spark, org_csv, "gov_interest_org")
    counts = tx.pair_counts_all(gov, org, read_keyword_files(spark, keyword_files), list_name, code=code)
    result = _json_result(spark, counts, f"{out}/pair_counts", F.desc("count"), "wordA", "wordB")
    class_rows = gi.class_subset(gov, org, code).agg(F.count(F.lit(1)))
    summary = result.agg(F.count(F.lit(1)).alias("matched_pairs")).withColumn("class_rows", class_rows.scalar())
    write_json_lines(summary, f"{out}/summary")
    return result


def description_keyword_pair_job(
    spark: SparkSession, detail_csv: str, keyword_files: str, output_dir: str | None = None,
    list_name: str = "R01A02",
) -> DataFrame:
    """Either-word pair counts of one list over description records; also the matched pair number."""
    out = _out(spark, output_dir, "description-keyword-pair")
    counts = tx.pair_counts_any(_csv(spark, detail_csv, "detail_text"), read_keyword_files(spark, keyword_files), list_name)
    result = _json_result(spark, counts, f"{out}/pair_counts", F.desc("count"), "wordA", "wordB")
    write_json_lines(result.agg(F.count(F.lit(1)).alias("matched_pairs")), f"{out}/summary")
    return result


def id_list_keyword_pair_job(
    spark: SparkSession, detail_csv: str, id_folder: str, keyword_files: str, output_dir: str | None = None,
    list_name: str = "R01A02",
) -> DataFrame:
    """Either-word pair counts over watch-listed patents' descriptions, plus their ids.

    Every CSV file of ``id_folder`` is read by its own header (a file
    without ``patent_id`` fails the job).  Writes the counts, the matched
    pair number and the patent ids that go with the counts.
    """
    out = _out(spark, output_dir, "id-list-keyword-pair")
    detail = _staged(spark, _csv(spark, detail_csv, "detail_text"), out, "detail_text")
    ids = read_folder_by_header(spark, id_folder, "patent_id")
    lines = read_keyword_files(spark, keyword_files)
    counts = tx.pair_counts_any(detail, lines, list_name, ids=ids)
    result = _json_result(spark, counts, f"{out}/pair_counts", F.desc("count"), "wordA", "wordB")
    write_json_lines(result.agg(F.count(F.lit(1)).alias("matched_pairs")), f"{out}/summary")
    write_json_lines(tx.described_ids(detail, ids).where(result.exists()), f"{out}/patent_ids")
    return result


def weighted_keyword_search_job(
    spark: SparkSession, detail_csv: str, output_dir: str | None = None,
    word_a: str = "cache", weight_a: float = 2.0, word_b: str = "coherency", weight_b: float = 1.0,
) -> DataFrame:
    """Patents whose descriptions hold both words, ranked by weighted count, as JSON."""
    out = _out(spark, output_dir, "weighted-search")
    ranked = tx.weighted_search(_csv(spark, detail_csv, "detail_text"), word_a, weight_a, word_b, weight_b)
    return _json_result(spark, ranked, f"{out}/ranking", F.desc("weightedCount"), "patent_id")


def table_to_json_job(
    spark: SparkSession, csv_path: str, output_dir: str | None = None, schema: StructType | str | None = None
) -> DataFrame:
    """A whole CSV export as JSON Lines text, one object per row, NULL fields left out.

    ``schema`` (a schema or its DDL text, ``"patent_id string, num_claims int"``)
    gives numbers their JSON type; without it every value is a string.
    """
    out = _out(spark, output_dir, "table-to-json")
    records = json_records(read_csv_export(spark, csv_path, schema=schema or None))
    records.write.text(f"{out}/records")
    return spark.read.text(f"{out}/records")


def co_owner_network_job(spark: SparkSession, assignee_csv: str, output_dir: str | None = None) -> DataFrame:
    """Organisations linked by jointly owned patents, directly or through others, as JSON."""
    out = _out(spark, output_dir, "co-owner-network")
    return _json_result(spark, ow.co_owner_network(_csv(spark, assignee_csv, "assignee")), f"{out}/networks", "network", pf.ORG)


def closest_rivals_job(
    spark: SparkSession, assignee_csv: str, cpc_csv: str, output_dir: str | None = None, name: str = "Norvale Limited"
) -> DataFrame:
    """Organisations by how alike their patents are spread over CPC groups to a company's, as JSON."""
    out = _out(spark, output_dir, "closest-rivals")
    rivals = ow.closest_rivals(_csv(spark, assignee_csv, "assignee"), _csv(spark, cpc_csv, "cpc"), name)
    return _json_result(spark, rivals, f"{out}/rivals", F.desc("similarity"), pf.ORG)


def portfolio_gaps_job(
    spark: SparkSession, assignee_csv: str, cpc_csv: str, output_dir: str | None = None, name: str = "Norvale Limited"
) -> DataFrame:
    """CPC groups that a company lacks although similar organisations patent in them, as JSON."""
    out = _out(spark, output_dir, "portfolio-gaps")
    gaps = ow.portfolio_gaps(_csv(spark, assignee_csv, "assignee"), _csv(spark, cpc_csv, "cpc"), name)
    return _json_result(spark, gaps, f"{out}/gaps", F.desc("score"), "cpc_group")


def watch_list_expansion_job(
    spark: SparkSession, detail_csv: str, id_folder: str, output_dir: str | None = None, list_name: str = "litigation.csv"
) -> DataFrame:
    """Patents whose descriptions resemble those of one watch list, most similar first, as JSON."""
    out = _out(spark, output_dir, "watch-list-expansion")
    listed = read_folder_by_header(spark, id_folder, "patent_id").where(F.col("list_name") == list_name)
    found = th.similar_to_listed(_csv(spark, detail_csv, "detail_text"), listed)
    return _json_result(spark, found, f"{out}/similar", F.desc("similarity"), "patent_id")


def emerging_terms_job(
    spark: SparkSession, detail_csv: str, patent_csv: str, output_dir: str | None = None, split: int = 2015
) -> DataFrame:
    """Words that patents granted from ``split`` on use more than earlier ones, as JSON."""
    out = _out(spark, output_dir, "emerging-terms")
    detail = _staged(spark, _csv(spark, detail_csv, "detail_text"), out, "detail_text")
    terms = th.emerging_terms(detail, _csv(spark, patent_csv, "patent"), split)
    return _json_result(spark, terms, f"{out}/terms", F.desc_nulls_first("growth"), "value")


def research_class_suggestion_job(
    spark: SparkSession, detail_csv: str, keyword_files: str, output_dir: str | None = None
) -> DataFrame:
    """For each patent the research class whose keyword list fits its description best, as JSON."""
    out = _out(spark, output_dir, "research-class-suggestion")
    detail = _staged(spark, _csv(spark, detail_csv, "detail_text"), out, "detail_text")
    return _json_result(spark, th.suggested_classes(detail, read_keyword_files(spark, keyword_files)), f"{out}/classes", "patent_id")


def text_topics_job(
    spark: SparkSession, detail_csv: str, output_dir: str | None = None, topics: int = 10, seed: int = 1
) -> DataFrame:
    """Recurring topics of the full descriptions and each patent's mix of them, as JSON."""
    out = _out(spark, output_dir, "text-topics")
    found = patent_topics(_csv(spark, detail_csv, "detail_text"), topics, seed=seed)
    return _json_result(spark, found, f"{out}/topics", "patent_id", F.desc("share"), "topic")


def cpc_level_report_job(spark: SparkSession, cpc_csv: str, output_dir: str | None = None) -> DataFrame:
    """Distinct patents per code at every level of the CPC scheme, as JSON."""
    out = _out(spark, output_dir, "cpc-levels")
    counts = cls.cpc_level_counts(_csv(spark, cpc_csv, "cpc", required=["patent_id", *cls.CPC_LEVELS.values()]))
    place = F.array_position(F.array(*map(F.lit, cls.CPC_LEVELS)), F.col("level"))
    return _json_result(spark, counts, f"{out}/levels", place, F.desc("patents"), "code")


def owner_name_matching_job(spark: SparkSession, assignee_csv: str, output_dir: str | None = None) -> DataFrame:
    """Each organisation name with the main spelling of its group, as a Parquet table that replaces the last one.

    Other jobs read it with :func:`newest_result`.
    """
    version = new_version(spark, _out(spark, output_dir, "owner-names"))
    main_owner_names(_csv(spark, assignee_csv, "assignee")).write.parquet(f"{version}/table")
    publish(spark, version)
    return spark.read.parquet(f"{version}/table").orderBy("main_name", pf.ORG)


# Pairs of search words: plain ones, short ones with letters beyond ASCII, and one with a wildcard.
SEARCHES = (("cache", "coherency"), ("µm", "Ångström"), ("cache_line", "bus"))


def text_search_index_job(
    spark: SparkSession, detail_csv: str, output_dir: str | None = None,
    searches: Sequence[tuple[str, str]] = SEARCHES, weight: float = 2.0,
) -> DataFrame:
    """Store a new search index of all descriptions in place of the last one, and answer ``searches`` from it."""
    out = _out(spark, output_dir, "text-search-index")
    version = new_version(spark, out)
    si.build_text_index(_csv(spark, detail_csv, "detail_text"), version)
    publish(spark, version)
    return indexed_search(spark, out, searches, weight)


def indexed_search(
    spark: SparkSession, output_dir: str, searches: Sequence[tuple[str, str]] = SEARCHES, weight: float = 2.0
) -> DataFrame:
    """Answer keyword searches from the index that :func:`text_search_index_job` stored last."""
    return si.search_text_index(spark, _newest(spark, output_dir), searches, weight)


def _newest(spark: SparkSession, output_dir: str) -> str:
    version = current_version(spark, output_dir.rstrip("/"))
    if version is None:
        raise ValueError(f"{output_dir} holds no complete result")
    return version


def newest_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The table that the last complete run of a job left in ``output_dir``."""
    return spark.read.parquet(f"{_newest(spark, output_dir)}/table")


def passage_search_job(
    spark: SparkSession, detail_csv: str, output_dir: str | None = None, word_a: str = "cache", word_b: str = "coherency"
) -> DataFrame:
    """Where two search words stand closest together in each patent's description, as JSON."""
    out = _out(spark, output_dir, "passage-search")
    found = closest_passages(_csv(spark, detail_csv, "detail_text"), word_a, word_b)
    return _json_result(spark, found, f"{out}/passages", "length", "patent_id")


def keyword_list_mining_job(spark: SparkSession, gov_csv: str, output_dir: str | None = None, keywords: int = 10) -> DataFrame:
    """Draft a keyword-pair list for every research class from its own texts.

    ``{output_dir}/lists`` holds a folder ``list_name=CLASS`` with one text file of
    ``wordA,wordB`` lines per class, which the keyword-pair jobs take as their
    keyword files.  The pairs with their numbers of patents are stored as JSON.
    """
    out = _out(spark, output_dir, "keyword-lists")
    gov = _staged(spark, _csv(spark, gov_csv, "gov_interest"), out, "gov_interest")
    order = ["class", F.desc("patents"), "wordA", "wordB"]
    pairs = _json_result(spark, typical_pairs(gov, keywords), f"{out}/pairs", *order)
    lines = pairs.repartition("class").sortWithinPartitions(*order)
    line = F.concat_ws(",", "wordA", "wordB").alias("value")
    lines.select(F.col("class").alias("list_name"), line).write.partitionBy("list_name").text(f"{out}/lists")
    return pairs


def weekly_update_job(
    spark: SparkSession, patent_csv: str, assignee_csv: str, cpc_csv: str, output_dir: str | None = None
) -> DataFrame:
    """Take one delivery of grants into the stored profile of every organisation's technology fields.

    The first delivery into ``output_dir`` starts the profile; each further one
    updates it from the stored result, without its exports.  A delivery that fails
    half-way changes nothing, and one that arrives again counts no patent twice.
    Run one update at a time.  :func:`newest_result` reads the profile.  Every
    version also holds the patents it counted first, so all of them are needed.
    """
    out = _out(spark, output_dir, "owner-fields")
    earlier, version = published_versions(spark, out), new_version(spark, out)
    cpc = _csv(spark, cpc_csv, "cpc", required=["patent_id", "cpc_subclass"])
    new = delivered = saved(of.delivered_fields(_csv(spark, patent_csv, "patent"), _csv(spark, assignee_csv, "assignee"), cpc))
    if earlier:
        new = of.not_counted(delivered, spark.read.parquet(*[f"{v}/counted" for v in earlier]))
    new.select(*of.FIELD, "patent_id").sort("patent_id").write.parquet(f"{version}/counted")
    new = spark.read.parquet(f"{version}/counted")
    schema = f"{pf.ORG} string, cpc_subclass string, patents long, last_date date"
    profile = spark.read.parquet(f"{earlier[-1]}/table") if earlier else spark.createDataFrame([], schema)
    of.updated_profile(profile, delivered, new).write.parquet(f"{version}/table")
    publish(spark, version)
    return spark.read.parquet(f"{version}/table").orderBy(*of.FIELD)


def load_exports_job(
    spark: SparkSession, exports: Mapping[str, str], output_dir: str | None = None, schemas: Schemas = None
) -> DataFrame:
    """Load CSV exports into typed Parquet tables and report the rows of each.

    ``exports`` gives the folder of each table, ``patent`` among them.  Of rows
    equal in every column one stays.  Rows whose patent is not in ``patent`` go
    to a quarantine table.  All tables are replaced together, once all are
    written; :func:`loaded_table` reads them.  Each export is parsed once.
    """
    out = _out(spark, output_dir, "load-exports")
    version, staging = new_version(spark, out), new_work_dir(spark, "load-exports-staging")
    patents, report = None, []
    for table in sorted(exports, key=lambda t: t != "patent"):
        checked = quality.checked_rows(_csv(spark, exports[table], table, schemas), patents)
        # Counted while the rows are written, so that they are not read again for the report.
        counts, rows_read = Observation(), F.coalesce(F.sum("_copies"), F.lit(0))
        checked = checked.observe(counts, rows_read.alias("read"), F.count(F.lit(1)).alias("kept"), F.count_if("_orphan").alias("orphaned"))
        checked = _staged(spark, checked.drop("_copies"), staging, table)
        if table == "patent":
            patents = checked.select("patent_id").distinct()
        for folder, kept in (("tables", ~F.col("_orphan")), ("quarantine", F.col("_orphan"))):
            checked.where(kept).drop("_orphan").write.parquet(f"{version}/{folder}/{table}")
        n = counts.get
        report.append((table, n["read"], n["read"] - n["kept"], n["orphaned"], n["kept"] - n["orphaned"]))
    columns = "table_name string, rows_read long, rows_repeated long, rows_orphaned long, rows_loaded long"
    spark.createDataFrame(report, columns).coalesce(1).write.json(f"{version}/report")
    publish(spark, version)
    return read_json_lines(spark, f"{version}/report", columns)


def loaded_table(spark: SparkSession, output_dir: str, table: str, quarantined: bool = False) -> DataFrame:
    """A table as the last complete :func:`load_exports_job` into ``output_dir`` left it, or its orphaned rows."""
    return spark.read.parquet(f"{_newest(spark, output_dir)}/{'quarantine' if quarantined else 'tables'}/{table}")


def csv_roundtrip_job(spark: SparkSession, df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a CSV folder and read it back: values come back as written."""
    from patentlens.sources.csv import csv_roundtrip

    out = free_folder(spark, _out(spark, output_dir, "csv-roundtrip"))
    return csv_roundtrip(spark, df, f"{out}/table")


def patent_validation_job(spark: SparkSession, patent: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write validated grant rows and quarantined rows as two Parquet tables; return the valid rows."""
    out = _out(spark, output_dir, "patent-validation")
    valid, quarantine = quality.validate_patents(patent)
    valid.write.parquet(f"{out}/valid")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/valid")


def patent_profile_json_job(
    spark: SparkSession, patent: DataFrame, assignee: DataFrame, cpc: DataFrame, ipc: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Per-patent nested profiles written as JSON Lines (for a search index); returned read back."""
    out = _out(spark, output_dir, "patent-profiles")
    return _json_result(spark, cls.patent_profiles(patent, assignee, cpc, ipc), f"{out}/profiles")


# Command-line jobs: name -> (function, input arguments, options with defaults).
_CLI_JOBS = {
    "assignee-cpc-profile": (assignee_cpc_profile_job, ["assignee_csv", "cpc_csv"], {"name": "Norvale Limited"}),
    "all-assignees-cpc-profile": (all_assignees_cpc_profile_job, ["assignee_csv", "cpc_csv"], {}),
    "assignee-patents-before": (assignee_patents_before_job, ["assignee_csv", "patent_csv"],
                                {"name": "Norvale Limited", "cutoff": 2005}),
    "assignee-patents-before-sql": (assignee_patents_before_sql_job, ["assignee_csv", "patent_csv"],
                                    {"name": "Norvale Limited", "cutoff": 2005}),
    "ipc-top-cpc": (ipc_top_cpc_job, ["assignee_csv", "cpc_csv", "ipc_csv"], {"name": "Norvale Limited", "k": 5}),
    "year-top-cpc": (year_top_cpc_job, ["patent_csv", "cpc_csv"], {"lo": 2002, "hi": 2005, "k": 5}),
    "competitor-report": (competitor_field_report_job, ["assignee_csv", "cpc_csv", "patent_csv"],
                          {"names": "Norvale Limited,Veyralux,Halvergate Semiconductor LLC",
                           "group": "G06F12/0815"}),
    "rpc-class-count": (rpc_class_count_job, ["gov_csv", "org_csv"], {}),
    "text-mining": (gov_interest_text_mining_job, ["gov_csv", "org_csv", "keyword_files"],
                    {"code": "R01A02", "pair_list": "R01A01", "terms": "cache,coherency"}),
    "rpc-keyword-pair": (rpc_keyword_pair_job, ["gov_csv", "org_csv", "keyword_files"],
                         {"code": "R01A02", "list_name": "R01A02"}),
    "description-keyword-pair": (description_keyword_pair_job, ["detail_csv", "keyword_files"],
                                 {"list_name": "R01A02"}),
    "id-list-keyword-pair": (id_list_keyword_pair_job, ["detail_csv", "id_folder", "keyword_files"],
                             {"list_name": "R01A02"}),
    "weighted-search": (weighted_keyword_search_job, ["detail_csv"],
                        {"word_a": "cache", "weight_a": 2.0, "word_b": "coherency", "weight_b": 1.0}),
    "co-owner-network": (co_owner_network_job, ["assignee_csv"], {}),
    "closest-rivals": (closest_rivals_job, ["assignee_csv", "cpc_csv"], {"name": "Norvale Limited"}),
    "portfolio-gaps": (portfolio_gaps_job, ["assignee_csv", "cpc_csv"], {"name": "Norvale Limited"}),
    "watch-list-expansion": (watch_list_expansion_job, ["detail_csv", "id_folder"], {"list_name": "litigation.csv"}),
    "emerging-terms": (emerging_terms_job, ["detail_csv", "patent_csv"], {"split": 2015}),
    "research-class-suggestion": (research_class_suggestion_job, ["detail_csv", "keyword_files"], {}),
    "text-topics": (text_topics_job, ["detail_csv"], {"topics": 10, "seed": 1}),
    "cpc-levels": (cpc_level_report_job, ["cpc_csv"], {}),
    "owner-names": (owner_name_matching_job, ["assignee_csv"], {}),
    "text-search-index": (text_search_index_job, ["detail_csv"], {}),
    "passage-search": (passage_search_job, ["detail_csv"], {"word_a": "cache", "word_b": "coherency"}),
    "keyword-list-mining": (keyword_list_mining_job, ["gov_csv"], {"keywords": 10}),
    "weekly-update": (weekly_update_job, ["patent_csv", "assignee_csv", "cpc_csv"], {}),
    "table-to-json": (table_to_json_job, ["csv_path"], {"schema": ""}),
}

# Options given as comma-separated lists on the command line.
_LIST_OPTIONS = {"names", "terms"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job: ``python -m patentlens.jobs JOB INPUT... OUTPUT_DIR [--option value]``."""
    parser = argparse.ArgumentParser(prog="python -m patentlens.jobs", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (func, inputs, options) in _CLI_JOBS.items():
        p = sub.add_parser(name, help=(func.__doc__ or "").split("\n")[0])
        for arg in inputs:
            p.add_argument(arg)
        p.add_argument("output_dir")
        for opt, default in options.items():
            p.add_argument("--" + opt.replace("_", "-"), dest=opt, type=type(default), default=default)
        p.add_argument("--show", type=int, default=20, help="result rows to print")
    args = parser.parse_args(argv)
    func, inputs, options = _CLI_JOBS[args.job]
    spark = SparkSession.getActiveSession() or local_session()
    kwargs = {opt: getattr(args, opt) for opt in options}
    for opt in _LIST_OPTIONS & kwargs.keys():
        kwargs[opt] = [v for v in kwargs[opt].split(",") if v]
    result = func(spark, *[getattr(args, a) for a in inputs], args.output_dir, **kwargs)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
