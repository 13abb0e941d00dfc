"""Account influence against a direct solution of its equations."""

from __future__ import annotations

import re

import numpy as np
import pytest

from postlens.operators.influence import account_influence, mention_links
from postlens.plans import reports as P
from postlens.sources.tables import read_posts


def solved(links: set[tuple[str, str]]) -> dict[str, float]:
    names = sorted({name for link in links for name in link})
    out = {name: [b for a, b in links if a == name] for name in names}
    steps = np.full((len(names), len(names)), 1 / len(names))
    for at, name in enumerate(names):
        if out[name]:
            steps[:, at] = [(other in out[name]) / len(out[name]) for other in names]
    ranks = np.linalg.solve(np.eye(len(names)) - 0.85 * steps, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, ranks))


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_influence_solves_its_equations(spark, request, table):
    folder = request.getfixturevalue(table)
    links = set()
    for row in read_posts(spark, folder).collect():
        if row.username is not None:
            author = row.username if "@" in row.username else f"{row.username}@relay.example"
            links |= {(author, f"{name}@{host}")
                      for host, name in re.findall(r'href="https://([^/@"]+)/@([^/@"]+)"', row.content_html or "")}
    links = {(a, b) for a, b in links if a != b}
    want = solved(links)
    found = {row.account: row for row in P.account_influence(spark, folder).collect()}
    assert len(want) > 10 and set(found) == set(want)
    assert sum(row.influence for row in found.values()) == pytest.approx(1)
    for name, row in found.items():
        assert row.influence == pytest.approx(want[name], rel=1e-3)
        assert row.mentioned_by == sum(b == name for _, b in links)


def test_nobody_mentions_anybody(spark, tmp_dir):
    posts = spark.createDataFrame([("ann", '<a href="https://relay.example/@ann">@ann</a>'), (None, None)],
                                  "username string, content_html string")
    assert account_influence(mention_links(posts), f"{tmp_dir}/steps").count() == 0
