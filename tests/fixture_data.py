"""A small hand-made patent data set whose results are worked out by hand.

Company names, codes and texts are invented.  It holds the awkward cases on
purpose: a repeated patent row, a malformed date, a NULL owner, an owner
name in other case and with a suffix, a class field holding two codes, a
NULL description, a patent without agency rows, and keyword lines with a
wildcard, a repeat, a missing second word and a word found nowhere.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PATENT = [
    ("P1", "2002-03-05", "u"), ("P1", "2002-03-05", "u"), ("P2", "2004-12-31", "u"), ("P3", "2005-01-01", "u"),
    ("P4", "unknown", "u"), ("P5", "2006-06-06", None), ("P6", "2001-12-31", "u"),
]
ASSIGNEE = [
    ("P1", "Acme Limited"), ("P2", "Acme Limited"), ("P2", "Acme Limited UK"), ("P3", "Acme Limited"),
    ("P4", "Acme Limited"), ("P5", "Borel Corporation"), ("P6", "ACME LIMITED"), ("P6", None),
]
CPC = [
    ("P1", "G1"), ("P1", "G2"), ("P2", "G1"), ("P3", "G1"), ("P3", "G2"), ("P3", "G3"),
    ("P3", "G4"), ("P3", "G5"), ("P3", "G6"), ("P4", "G1"), ("P5", "G1"), ("P6", "G2"),
]
IPC = [("P1", "G", "06", "F", "9"), ("P2", "G", "06", "F", "9"), ("P3", "H", "04", "L", "1"), ("P4", "G", "06", "F", None)]
GOV = [
    ("P1", "R01A02", "t", "the cache", "coherency of the  bus "),
    ("P2", "R01A02 R01A01", "t", "The cached bus", "a bus"),
    ("P3", "R01A01", "t", "cache coherency", None),
    ("P4", "R01A03", "t", "cache", "coherency"),
]
ORG = [("P1", "x"), ("P1", "y"), ("P2", "x"), ("P3", "x")]
DETAIL = [("P1", "A cache B"), ("P1", "B bus A"), ("P2", "A B coherency"), ("P3", "A only"), ("P4", None)]
IDS = [("P1", "list1"), ("P3", "list1")]
KEYWORD_VALUES = ["cache,coherency", "b_s,cache", "bus,zzz", "bus,zzz", "bus", "yyy,zzz"]


def tables(spark: SparkSession) -> dict:
    return {
        "patent": spark.createDataFrame(PATENT, "patent_id string, patent_date string, patent_type string"),
        "assignee": spark.createDataFrame(ASSIGNEE, "patent_id string, disambig_assignee_organization string"),
        "cpc": spark.createDataFrame(CPC, "patent_id string, cpc_group string"),
        "ipc": spark.createDataFrame(IPC, "patent_id string, section string, ipc_class string, subclass string, main_group string"),
        "gov": spark.createDataFrame(GOV, "patent_id string, rpc_num string, title string, abstract string, description string"),
        "org": spark.createDataFrame(ORG, "patent_id string, fedagency_name string"),
        "detail": spark.createDataFrame(DETAIL, "patent_id string, description_text string"),
        "ids": spark.createDataFrame(IDS, "patent_id string, list_name string"),
        "lines": spark.createDataFrame(
            [("L", i + 1, v) for i, v in enumerate(KEYWORD_VALUES)], "list_name string, line_no int, value string"
        ),
    }
