"""Spelling variants brought together, against a comparison of all names."""

import random
import re
from collections import defaultdict

from patentlens.plans.owner_names import alike_forms, main_owner_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def made_up_names(r):
    """Company names with common endings, and misspelt copies of them."""
    ends = [" limited", " corporation", " Semiconductor LLC", "", " gmbh & co"]
    names = ["".join(r.choices("abcdeéß", k=r.randrange(1, 24))) + r.choice(ends) for _ in range(60)]
    for name in list(names):
        for _ in range(r.randrange(4)):
            letters = list(name)
            for _ in range(r.randrange(1, 4)):
                place = r.randrange(len(letters) + 1)
                letters[place : place + r.randrange(2)] = r.choices("abx ", k=r.randrange(2))
            names.append(r.choice([str, str.upper])("".join(letters)))
    return names + ["", " ", "a\t b", "A  B", "x" * 300, "x" * 299 + "y"]


def test_all_alike_forms_are_found(spark):
    forms = sorted({re.sub(r"[ \t-\r]+", " ", n.lower()).strip(" ") for n in made_up_names(random.Random(1))})
    got = {tuple(r) for r in alike_forms(spark.createDataFrame([(f,) for f in forms], "form string")).collect()}
    assert got == {(a, b) for a in forms for b in forms if a != b and 10 * distance(a, b) <= max(len(a), len(b))}
    assert len(got) > 50


def test_names_follow_their_most_common_spelling(spark):
    # Each name is one edit from the next, so the first is reached over two others.
    steps = ["norvale limited", "norvale limitee", "norvale limiteex", "norvalo limiteex"]
    rows = [(f"{name}{i}", name) for n, name in enumerate(steps) for i in range(9 - 2 * n)]
    rows += [("shared", steps[0]), ("shared", "NORVALE  Limited"), ("shared", steps[0]), ("p", None), ("p", "far")]
    got = {r[0]: tuple(r)[1:] for r in main_owner_names(spark.createDataFrame(rows, "patent_id string, disambig_assignee_organization string")).collect()}
    patents = defaultdict(set)
    for patent, name in rows:
        patents[name].add(patent)
    everything = len(set().union(*(patents[n] for n in [*steps, "NORVALE  Limited"])))
    assert got == {n: (len(patents[n]), steps[0], everything) for n in [*steps, "NORVALE  Limited"]} | {"far": (1, "far", 1)}
