"""Named reports over a folder of patent tables.

Each function takes a session and a folder holding ``{table}.parquet`` files
(``patent``, ``assignee``, ``cpc``, ``ipc``, ``gov_interest``,
``gov_interest_org``, ``detail_text``, ``patent_ids``, ``keyword_lines``)
and returns one lazy DataFrame.  Parameters default to the values the
original analyses used; pass others to ask other questions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patentlens.plans import classification as cls
from patentlens.plans import gov_interest as gi
from patentlens.plans import portfolio as pf
from patentlens.plans import text as tx
from patentlens.sources.keywords import parse_keyword_lines
from patentlens.sources.tables import read_table

# Default parameters of the original reports.
COMPANY = "Norvale Limited"
COMPETITORS = ("Norvale Limited", "Veyralux", "Halvergate Semiconductor LLC")
FIELD_GROUP = "G06F12/0815"
CUTOFF_YEAR = 2005
YEAR_RANGE = (2002, 2005)
CLASS_CODE = "R01A02"
PAIR_LIST = "R01A01"
CLASS_PAIR_LIST = "R01A02"
TERMS = ("cache", "coherency")
SEARCH = ("cache", 2.0, "coherency", 1.0)


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# Portfolio -------------------------------------------------------------------

def assignee_cpc_counts(spark, data_dir, name: str | None = COMPANY):
    """Joined assignee x CPC rows per CPC group for owners containing ``name``."""
    assignee, cpc = _t(spark, data_dir, "assignee", "cpc")
    return pf.assignee_cpc_counts(assignee, cpc, name)


def all_assignees_cpc_counts(spark, data_dir):
    """Joined assignee x CPC rows per CPC group over all owners."""
    return assignee_cpc_counts(spark, data_dir, None)


def assignee_patents_before(spark, data_dir, name: str = COMPANY, cutoff: int = CUTOFF_YEAR, columns=None):
    """A company's owner x patent rows granted before ``cutoff``, newest first."""
    assignee, patent = _t(spark, data_dir, "assignee", "patent")
    return pf.assignee_patents_before(assignee, patent, name, cutoff, columns)


def assignee_patents_by_year(spark, data_dir, name: str = COMPANY, cutoff: int = CUTOFF_YEAR):
    """A company's owner x patent rows before ``cutoff`` nested per grant year."""
    assignee, patent = _t(spark, data_dir, "assignee", "patent")
    return pf.assignee_patents_by_year(assignee, patent, name, cutoff)


def competitor_counts(spark, data_dir, names: Sequence[str] = COMPETITORS, group: str = FIELD_GROUP):
    """Joined rows per competitor (exact name) in one CPC group, zeros kept."""
    a, c, p = _t(spark, data_dir, "assignee", "cpc", "patent")
    return pf.competitor_counts(a, c, p, names, group, "exact")


def competitor_counts_contains(spark, data_dir, names: Sequence[str] = COMPETITORS, group: str = FIELD_GROUP):
    """Joined rows per competitor in one CPC group, owner names only containing it."""
    a, c, p = _t(spark, data_dir, "assignee", "cpc", "patent")
    return pf.competitor_counts(a, c, p, names, group, "contains")


def competitor_counts_by_year(spark, data_dir, names: Sequence[str] = COMPETITORS, group: str = FIELD_GROUP):
    """Joined rows per competitor and grant year in one CPC group."""
    a, c, p = _t(spark, data_dir, "assignee", "cpc", "patent")
    return pf.competitor_counts_by_year(a, c, p, names, group)


def competitor_cpc_counts(spark, data_dir, names: Sequence[str] = COMPETITORS):
    """Joined rows per competitor in every CPC group."""
    a, c, p = _t(spark, data_dir, "assignee", "cpc", "patent")
    return pf.competitor_cpc_counts(a, c, p, names)


def competitor_report(spark, data_dir, names: Sequence[str] = COMPETITORS, group: str = FIELD_GROUP, labels=None):
    """Numbered text lines comparing competitors in one CPC group."""
    a, c, p = _t(spark, data_dir, "assignee", "cpc", "patent")
    return pf.competitor_report(None, pf.competitor_counts_by_year(a, c, p, names, group), names, labels)


def assignee_cpc_year_counts(spark, data_dir, name: str = COMPANY):
    """A company's joined rows per CPC group and grant year."""
    a, c, p = _t(spark, data_dir, "assignee", "cpc", "patent")
    return pf.assignee_cpc_year_counts(a, c, p, name)


def assignee_year_counts(spark, data_dir):
    """Distinct patents per organisation and grant year."""
    a, p = _t(spark, data_dir, "assignee", "patent")
    return pf.assignee_year_counts(a, p)


def assignee_name_variants(spark, data_dir, name: str = COMPANY):
    """Organisation names that contain ``name`` ignoring case but differ from it."""
    (a,) = _t(spark, data_dir, "assignee")
    return pf.assignee_name_variants(a, name)


def top_assignees_per_cpc_group(spark, data_dir, k: int = 5):
    """The ``k`` organisations with the most joined rows in each CPC group."""
    a, c = _t(spark, data_dir, "assignee", "cpc")
    return pf.top_assignees_per_cpc_group(a, c, k)


# Classification ---------------------------------------------------------------

def ipc_top_cpc(spark, data_dir, name: str | None = COMPANY, k: int = 5):
    """For each IPC code, the ``k`` CPC groups co-occurring most (one company's patents)."""
    a, c, i = _t(spark, data_dir, "assignee", "cpc", "ipc")
    patents = None if name is None else cls.company_patents(a, name)
    return cls.ipc_top_cpc(c, i, k, patents)


def ipc_top_cpc_all(spark, data_dir, k: int = 5):
    """For each IPC code, the ``k`` CPC groups co-occurring most over all patents."""
    c, i = _t(spark, data_dir, "cpc", "ipc")
    return cls.ipc_top_cpc(c, i, k)


def year_top_cpc(spark, data_dir, lo: int = YEAR_RANGE[0], hi: int = YEAR_RANGE[1], k: int = 5):
    """For each grant year in lo..hi, the ``k`` most frequent CPC groups."""
    p, c = _t(spark, data_dir, "patent", "cpc")
    return cls.year_top_cpc(p, c, lo, hi, k)


def year_top_cpc_for_assignee(spark, data_dir, name: str = COMPANY, lo: int = YEAR_RANGE[0],
                              hi: int = YEAR_RANGE[1], k: int = 5):
    """For each grant year in lo..hi, one company's ``k`` most frequent CPC groups."""
    a, p, c = _t(spark, data_dir, "assignee", "patent", "cpc")
    return cls.year_top_cpc(p, c, lo, hi, k, cls.company_patents(a, name))


def year_top_ipc(spark, data_dir, lo: int = YEAR_RANGE[0], hi: int = YEAR_RANGE[1], k: int = 5):
    """For each grant year in lo..hi, the ``k`` most frequent IPC codes."""
    p, i = _t(spark, data_dir, "patent", "ipc")
    return cls.year_top_ipc(p, i, lo, hi, k)


def cpc_group_cooccurrence(spark, data_dir):
    """Patents per pair of CPC groups assigned to the same patent."""
    (c,) = _t(spark, data_dir, "cpc")
    return cls.cpc_group_cooccurrence(c)


def approx_distinct_patents_per_cpc_group(spark, data_dir):
    """Estimated distinct patents per CPC group, from HLL sketches."""
    (c,) = _t(spark, data_dir, "cpc")
    return cls.approx_distinct_patents_per_cpc_group(c)


def patent_profile(spark, data_dir):
    """One nested profile per patent: dates, owners, CPC groups, IPC codes."""
    p, a, c, i = _t(spark, data_dir, "patent", "assignee", "cpc", "ipc")
    return cls.patent_profiles(p, a, c, i)


# Government interest ----------------------------------------------------------

def class_counts(spark, data_dir):
    """Joined government-interest rows per research class code."""
    g, o = _t(spark, data_dir, "gov_interest", "gov_interest_org")
    return gi.class_counts(g, o)


def class_flag(spark, data_dir, code: str = CLASS_CODE, only_flagged: bool = False):
    """Joined rows flagged 1 where the class equals ``code``, else 2."""
    g, o = _t(spark, data_dir, "gov_interest", "gov_interest_org")
    return gi.class_flag(g, o, code, only_flagged)


def class_flag_only(spark, data_dir, code: str = CLASS_CODE):
    """Joined rows whose class equals ``code`` exactly, with the flag column."""
    return class_flag(spark, data_dir, code, True)


def class_subset(spark, data_dir, code: str = CLASS_CODE):
    """Joined rows whose class field contains ``code``."""
    g, o = _t(spark, data_dir, "gov_interest", "gov_interest_org")
    return gi.class_subset(g, o, code)


def agency_class_counts(spark, data_dir):
    """Joined rows per funding agency and class code."""
    g, o = _t(spark, data_dir, "gov_interest", "gov_interest_org")
    return gi.agency_class_counts(g, o)


def rpc_class_counts_by_year(spark, data_dir):
    """Joined rows per class code and grant year."""
    g, o, p = _t(spark, data_dir, "gov_interest", "gov_interest_org", "patent")
    return gi.class_counts_by_year(g, o, p)


def assignee_gov_interest_counts(spark, data_dir):
    """Per organisation, its patents that carry a government-interest record."""
    a, g = _t(spark, data_dir, "assignee", "gov_interest")
    return gi.assignee_gov_interest_counts(a, g)


def term_cooccurrence_count(spark, data_dir, terms: Sequence[str] = TERMS):
    """Joined rows in which every term occurs in abstract or description."""
    g, o = _t(spark, data_dir, "gov_interest", "gov_interest_org")
    return gi.term_cooccurrence_count(g, o, terms)


def term_cooccurrence_by_year(spark, data_dir, terms: Sequence[str] = TERMS):
    """Per grant year, joined rows in which every term occurs."""
    g, o, p = _t(spark, data_dir, "gov_interest", "gov_interest_org", "patent")
    return gi.term_cooccurrence_by_year(g, o, p, terms)


# Text -------------------------------------------------------------------------

def word_counts(spark, data_dir):
    """Token occurrences over government-interest abstracts and descriptions."""
    g, o = _t(spark, data_dir, "gov_interest", "gov_interest_org")
    return tx.gov_word_counts(g, o)


def word_counts_no_stopwords(spark, data_dir):
    """Token occurrences without the thirteen stop words."""
    g, o = _t(spark, data_dir, "gov_interest", "gov_interest_org")
    return tx.gov_word_counts(g, o, stop_words=tx.STOP_WORDS)


def class_word_counts(spark, data_dir, code: str = CLASS_CODE):
    """Token occurrences within one research class."""
    g, o = _t(spark, data_dir, "gov_interest", "gov_interest_org")
    return tx.gov_word_counts(g, o, code=code)


def class_word_counts_all_classes(spark, data_dir):
    """Token occurrences within each research class that has a keyword list."""
    g, o, k = _t(spark, data_dir, "gov_interest", "gov_interest_org", "keyword_lines")
    return tx.class_word_counts_all_classes(g, o, k)


def top_words_per_class(spark, data_dir, k: int = 10):
    """The ``k`` most frequent non-stop words of each keyword-list class."""
    g, o, kl = _t(spark, data_dir, "gov_interest", "gov_interest_org", "keyword_lines")
    return tx.top_words_per_class(g, o, kl, k)


def detail_word_counts(spark, data_dir):
    """Token occurrences over all full-description texts."""
    (d,) = _t(spark, data_dir, "detail_text")
    return tx.detail_word_counts(d)


def detail_word_patent_frequency(spark, data_dir):
    """Distinct patents using each description token."""
    (d,) = _t(spark, data_dir, "detail_text")
    return tx.detail_word_patent_frequency(d)


def approx_top_words(spark, data_dir, k: int = 100):
    """The ``k`` most frequent description tokens, in one pass."""
    (d,) = _t(spark, data_dir, "detail_text")
    return tx.approx_top_words(d, k)


def keyword_pairs_parse(spark, data_dir):
    """Keyword-list lines parsed into (wordA, wordB) pairs."""
    (k,) = _t(spark, data_dir, "keyword_lines")
    return parse_keyword_lines(k)


def pair_counts_all(spark, data_dir, list_name: str = PAIR_LIST, literal: bool = False):
    """Both-word keyword-pair counts over government-interest text."""
    g, o, k = _t(spark, data_dir, "gov_interest", "gov_interest_org", "keyword_lines")
    return tx.pair_counts_all(g, o, k, list_name, literal=literal)


def pair_counts_all_literal(spark, data_dir, list_name: str = PAIR_LIST):
    """Both-word pair counts with keywords taken literally."""
    return pair_counts_all(spark, data_dir, list_name, literal=True)


def pair_counts_all_lists(spark, data_dir):
    """Both-word pair counts for every keyword list."""
    g, o, k = _t(spark, data_dir, "gov_interest", "gov_interest_org", "keyword_lines")
    return tx.pair_counts_all_lists(g, o, k)


def class_pair_counts(spark, data_dir, code: str = CLASS_PAIR_LIST, list_name: str = CLASS_PAIR_LIST):
    """Both-word pair counts within one research class."""
    g, o, k = _t(spark, data_dir, "gov_interest", "gov_interest_org", "keyword_lines")
    return tx.pair_counts_all(g, o, k, list_name, code=code)


def class_pair_counts_all_classes(spark, data_dir):
    """Both-word pair counts of each list within its own class."""
    g, o, k = _t(spark, data_dir, "gov_interest", "gov_interest_org", "keyword_lines")
    return tx.class_pair_counts_all_classes(g, o, k)


def pair_counts_by_year(spark, data_dir, list_name: str = PAIR_LIST):
    """Both-word pair counts per grant year."""
    g, o, p, k = _t(spark, data_dir, "gov_interest", "gov_interest_org", "patent", "keyword_lines")
    return tx.pair_counts_by_year(g, o, p, k, list_name)


def pair_counts_any(spark, data_dir, list_name: str = CLASS_PAIR_LIST, literal: bool = False):
    """Either-word pair counts over description texts."""
    d, k = _t(spark, data_dir, "detail_text", "keyword_lines")
    return tx.pair_counts_any(d, k, list_name, literal=literal)


def pair_counts_any_literal(spark, data_dir, list_name: str = CLASS_PAIR_LIST):
    """Either-word pair counts over description texts, keywords literal."""
    return pair_counts_any(spark, data_dir, list_name, literal=True)


def pair_counts_for_ids(spark, data_dir, list_name: str = CLASS_PAIR_LIST):
    """Either-word pair counts over descriptions of watch-listed patents."""
    d, ids, k = _t(spark, data_dir, "detail_text", "patent_ids", "keyword_lines")
    return tx.pair_counts_any(d, k, list_name, ids=ids)


def pair_patent_ids(spark, data_dir, list_name: str = CLASS_PAIR_LIST):
    """Watch-listed ids that go with the either-word counts (all, if any pair matched)."""
    d, ids, k = _t(spark, data_dir, "detail_text", "patent_ids", "keyword_lines")
    return tx.pair_patent_ids(d, ids, k, list_name)


def pair_patent_ids_matched(spark, data_dir, list_name: str = CLASS_PAIR_LIST):
    """Watch-listed ids whose descriptions match some pair by either word."""
    d, ids, k = _t(spark, data_dir, "detail_text", "patent_ids", "keyword_lines")
    return tx.pair_patent_ids(d, ids, k, list_name, matched_only=True)


def weighted_search(spark, data_dir, mode: str = "all", scoring: str = "first"):
    """Patents ranked by weighted keyword matches in their descriptions."""
    (d,) = _t(spark, data_dir, "detail_text")
    wa, a, wb, b = SEARCH
    return tx.weighted_search(d, wa, a, wb, b, mode, scoring)


def weighted_search_additive(spark, data_dir):
    """Weighted search where each matching word adds its weight."""
    return weighted_search(spark, data_dir, "all", "additive")


def weighted_search_any(spark, data_dir):
    """Weighted search over descriptions holding either word."""
    return weighted_search(spark, data_dir, "any", "first")


def weighted_search_by_assignee(spark, data_dir):
    """Weighted search scores rolled up to owning organisations."""
    d, a = _t(spark, data_dir, "detail_text", "assignee")
    wa, a_w, wb, _ = SEARCH
    return tx.weighted_search_by_assignee(d, a, wa, a_w, wb)


# Loading and export -----------------------------------------------------------

def patent_validated(spark, data_dir, output_dir: str | None = None):
    """Distinct grant rows with a readable date (quarantine written beside them)."""
    from patentlens.jobs import patent_validation_job

    (p,) = _t(spark, data_dir, "patent")
    return patent_validation_job(spark, p, output_dir)


def csv_roundtrip(spark, data_dir, output_dir: str | None = None):
    """Government-interest records written as CSV and read back unchanged."""
    from patentlens.jobs import csv_roundtrip_job

    (g,) = _t(spark, data_dir, "gov_interest")
    return csv_roundtrip_job(spark, g, output_dir)


def patent_profile_json(spark, data_dir, output_dir: str | None = None):
    """Per-patent nested profiles, written as JSON Lines and read back."""
    from patentlens.jobs import patent_profile_json_job

    p, a, c, i = _t(spark, data_dir, "patent", "assignee", "cpc", "ipc")
    return patent_profile_json_job(spark, p, a, c, i, output_dir)


def table_to_json(spark, data_dir, table: str = "patent"):
    """A whole table as JSON records, one object per row, NULL fields left out."""
    from patentlens.sources.json import json_records

    (t,) = _t(spark, data_dir, table)
    return json_records(t)


# Streaming --------------------------------------------------------------------

def _landing(spark, data_dir: str, table: str) -> DataFrame:
    """Stream a table's files: its own folder, or its file within ``data_dir``."""
    from patentlens.streaming.counts import read_landing

    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
        return read_landing(spark, path, schema)
    return read_landing(spark, data_dir, schema, pattern=f"{table}.parquet")


def _run_counts(spark, counts: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    from patentlens.session import new_work_dir
    from patentlens.streaming.counts import current_counts, start_updates

    base = new_work_dir(spark, label)
    start_updates(counts, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return current_counts(spark, f"{base}/table", keys)


def streaming_rpc_class_counts(spark, data_dir):
    """Research-class counts kept current while government-interest records stream in."""
    from patentlens.streaming.counts import class_counts_stream

    (o,) = _t(spark, data_dir, "gov_interest_org")
    counts = class_counts_stream(_landing(spark, data_dir, "gov_interest"), o)
    return _run_counts(spark, counts, ["rpc_num"], "stream-class-counts")


def streaming_word_counts(spark, data_dir):
    """Description token counts kept current while description records stream in."""
    from patentlens.streaming.counts import word_counts_stream

    counts = word_counts_stream(_landing(spark, data_dir, "detail_text"))
    return _run_counts(spark, counts, ["value"], "stream-word-counts")


def streaming_assignee_cpc_counts(spark, data_dir, name: str = COMPANY):
    """One company's CPC group counts kept current while classification rows stream in."""
    from patentlens.streaming.counts import assignee_cpc_counts_stream

    (a,) = _t(spark, data_dir, "assignee")
    counts = assignee_cpc_counts_stream(_landing(spark, data_dir, "cpc"), a, name)
    return _run_counts(spark, counts, ["cpc_group"], "stream-assignee-cpc")


def streaming_year_top_cpc(spark, data_dir, lo: int = YEAR_RANGE[0], hi: int = YEAR_RANGE[1], k: int = 5):
    """Top CPC groups per grant year kept current while classification rows stream in."""
    from patentlens.streaming.counts import year_cpc_counts_stream, year_top_cpc_from_counts

    (p,) = _t(spark, data_dir, "patent")
    counts = year_cpc_counts_stream(_landing(spark, data_dir, "cpc"), p, lo, hi)
    return year_top_cpc_from_counts(_run_counts(spark, counts, ["year", "cpc_group"], "stream-year-top-cpc"), k)


def streaming_keyword_alerts(spark, data_dir, word_a: str = SEARCH[0], word_b: str = SEARCH[2]):
    """An alert row for every streamed description record holding both words."""
    from patentlens.session import new_work_dir
    from patentlens.streaming.counts import keyword_alerts_stream, start_alerts

    base = new_work_dir(spark, "stream-alerts")
    alerts = keyword_alerts_stream(_landing(spark, data_dir, "detail_text"), word_a, word_b)
    start_alerts(alerts, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/alerts")


# Trends and focus -------------------------------------------------------------

def cpc_group_growth(spark, data_dir):
    """Joined rows per CPC group and grant year with the change from the year before."""
    p, c = _t(spark, data_dir, "patent", "cpc")
    return cls.cpc_group_growth(p, c)


def assignee_top_cpc_share(spark, data_dir, k: int = 5):
    """Each organisation's largest CPC groups and their share of its joined rows."""
    a, c = _t(spark, data_dir, "assignee", "cpc")
    return cls.assignee_top_cpc_share(a, c, k)


def agency_top_words(spark, data_dir, k: int = 10):
    """The most frequent non-stop words in each funding agency's government-interest text."""
    g, o = _t(spark, data_dir, "gov_interest", "gov_interest_org")
    return tx.agency_top_words(g, o, k)


def detail_keyword_pair_by_year(spark, data_dir, list_name: str = CLASS_PAIR_LIST):
    """Either-word keyword-pair counts over full descriptions per grant year."""
    d, p, k = _t(spark, data_dir, "detail_text", "patent", "keyword_lines")
    return tx.detail_pair_counts_by_year(d, p, k, list_name)


def ipc_cpc_concordance(spark, data_dir):
    """For each IPC code, the share of its patents carrying each CPC subclass."""
    c, i = _t(spark, data_dir, "cpc", "ipc")
    return cls.ipc_cpc_concordance(c, i)


def assignee_type_cpc_profile(spark, data_dir):
    """Joined assignee x CPC rows per CPC group, split into company, individual and other owners."""
    a, c = _t(spark, data_dir, "assignee", "cpc")
    return pf.assignee_type_cpc_profile(a, c)


def claims_by_year(spark, data_dir):
    """Claim-count statistics per grant year and patent type over distinct grant records."""
    from patentlens.plans.quality import claims_by_year as stats

    (p,) = _t(spark, data_dir, "patent")
    return stats(p)


def cpc_group_first_year(spark, data_dir):
    """When each CPC group was first granted, and its joined rows in every year since."""
    p, c = _t(spark, data_dir, "patent", "cpc")
    return cls.cpc_group_first_year(p, c)


def competitor_field_share_by_year(spark, data_dir, names=COMPETITORS, group: str = FIELD_GROUP):
    """Named competitors' shares of one CPC group per grant year."""
    a, c, p = _t(spark, data_dir, "assignee", "cpc", "patent")
    return pf.competitor_field_share_by_year(a, c, p, names, group)


def keyword_pair_lift(spark, data_dir, list_name: str = PAIR_LIST):
    """Keyword pairs that meet more often than chance, strongest first."""
    g, o, k = _t(spark, data_dir, "gov_interest", "gov_interest_org", "keyword_lines")
    return tx.keyword_pair_lift(g, o, k, list_name)
