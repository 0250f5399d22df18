"""Ownership graph jobs against brute-force Python over small graphs, cycles included."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from cnpjlake.operators import ownership as ops
from cnpjlake.plans import ownership


def _brute(edges):
    nodes = {x for e in edges for x in e}
    owners = collections.defaultdict(set)
    for a, b in edges:
        owners[b].add(a)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = collections.defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    groups = {n: (min(c), len(c)) for c in comp.values() for n in c}
    ultimate = {}
    for r in nodes:
        if not owners[r]:
            continue
        seen, frontier, depth = {}, {r}, 0
        while frontier:
            depth += 1
            nxt = set()
            for x in frontier:
                for y in owners[x]:
                    if y not in seen:
                        seen[y] = depth
                        nxt.add(y)
            frontier = nxt
        ultimate.update({(r, y): d for y, d in seen.items() if not owners[y]})
    n = len(nodes)
    score = {v: 1 / n for v in nodes}
    for _ in range(2000):
        dangling = sum(score[v] for v in nodes if not owners[v])
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for v in nodes:
            for o in owners[v]:
                new[o] += 0.85 * score[v] / len(owners[v])
        score = new
    return groups, ultimate, score


def _check(spark, edges):
    df = spark.createDataFrame(sorted(edges), "owner string, owned string")
    groups, ultimate, score = _brute(edges)
    assert {r.root: (r.group_id, r.group_size) for r in ops.corporate_groups(df).collect()} == groups
    assert {(r.root, r.ultimate_owner): r.depth for r in ops.ultimate_owners(df).collect()} == ultimate
    got = {r.root: r.score for r in ops.ownership_rank(df).collect()}
    assert set(got) == set(score)
    assert all(abs(got[v] - score[v]) <= 1e-4 * score[v] for v in score)


def test_small_graphs_with_cycles(spark):
    edges = {
        ("A", "B"), ("B", "C"), ("C", "D"),            # chain: D's top owner is A at depth 3
        ("X", "Y"), ("Y", "X"), ("X", "Z"),             # a cycle with no top: Z gets no ultimate owner
        ("P", "Q"), ("R", "Q"), ("P", "S"), ("S", "Q"),  # two tops, different depths
        ("M", "N"), ("N", "O"), ("O", "M"), ("T", "M"),  # cycle owned from outside
    }
    _check(spark, edges)


def test_long_ownership_chain(spark):
    names = [f"{i:08d}" for i in range(211)]
    df = spark.createDataFrame(list(zip(names, names[1:])), "owner string, owned string")
    assert {(r.group_id, r.group_size) for r in ops.corporate_groups(df).collect()} == {(names[0], 211)}
    got = {(r.root, r.ultimate_owner, r.depth) for r in ops.ultimate_owners(df.where("owned < '00000020'")).collect()}
    assert got == {(names[i], names[0], i) for i in range(1, 20)}


def test_edges_from_partner_rows(spark):
    rows = [("00000002", "1", "00000001000191"), ("00000002", "1", "00000001000191"),
            ("00000003", "1", "000000030001"), ("00000004", "2", "00000001000191"),
            ("00000005", "1", "00000005000100"), (None, "1", "00000001000191")]
    partners = spark.createDataFrame(rows, "CNPJ_BASICO string, COD_IDENTIFICADOR_SOCIO string, CNPJ_CPF_SOCIO string")
    assert [tuple(r) for r in ops.ownership_edges(partners).collect()] == [("00000001", "00000002")]


def test_registry_graph(spark, mid_root):
    edges = set(duckdb.connect().execute(f"""
      SELECT DISTINCT substring(CNPJ_CPF_SOCIO, 1, 8), CNPJ_BASICO FROM '{os.path.join(mid_root, "socios.parquet")}'
      WHERE COD_IDENTIFICADOR_SOCIO = '1' AND length(CNPJ_CPF_SOCIO) = 14 AND CNPJ_BASICO IS NOT NULL
        AND substring(CNPJ_CPF_SOCIO, 1, 8) <> CNPJ_BASICO""").fetchall())
    groups, ultimate, score = _brute(edges)
    assert {r.root: (r.group_id, r.group_size) for r in ownership.corporate_groups(spark, mid_root).collect()} == groups
    assert {(r.root, r.ultimate_owner): r.depth for r in ownership.ultimate_owners(spark, mid_root).collect()} == ultimate
    got = {r.root: r.score for r in ownership.ownership_rank(spark, mid_root).collect()}
    assert all(abs(got[v] - score[v]) <= 1e-4 * score[v] for v in score)
    assert sum(got.values()) == pytest.approx(1.0)


def test_company_group_summary(spark, mid_root):
    con = duckdb.connect()
    edges = set(con.execute(f"""
      SELECT DISTINCT substring(CNPJ_CPF_SOCIO, 1, 8), CNPJ_BASICO FROM '{os.path.join(mid_root, "socios.parquet")}'
      WHERE COD_IDENTIFICADOR_SOCIO = '1' AND length(CNPJ_CPF_SOCIO) = 14 AND CNPJ_BASICO IS NOT NULL
        AND substring(CNPJ_CPF_SOCIO, 1, 8) <> CNPJ_BASICO""").fetchall())
    groups, _, _ = _brute(edges)
    current = con.execute(f"""
      SELECT CNPJ_BASICO, SITUACAO_CADASTRAL, UF FROM '{os.path.join(mid_root, "estabelecimentos.parquet")}'
      QUALIFY row_number() OVER (PARTITION BY CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV
        ORDER BY DATA_CARGA DESC, SITUACAO_CADASTRAL DESC NULLS LAST, UF DESC NULLS LAST) = 1""").fetchall()
    with_row = {r[0] for r in con.execute(f"SELECT DISTINCT CNPJ_BASICO FROM '{os.path.join(mid_root, 'empresas.parquet')}'").fetchall()}
    want = collections.defaultdict(lambda: [0, 0, 0, 0, set()])
    for node, (gid, _) in groups.items():
        want[gid][0] += 1
        want[gid][1] += node in with_row
    for root, status, uf in current:
        if root in groups:
            g = want[groups[root][0]]
            g[2] += 1
            g[3] += status == "02"
            if uf is not None:
                g[4].add(uf)
    expected = {gid: (a, b, c, d, len(e)) for gid, (a, b, c, d, e) in want.items()}
    got = {r.group_id: (r.n_companies, r.n_with_company_row, r.n_establishments, r.n_active, r.n_states)
           for r in ownership.company_group_summary(spark, mid_root).collect()}
    assert got == expected


def _persons(partners):
    """Persons by root, from a search upward from each root."""
    own, owners = collections.defaultdict(set), collections.defaultdict(set)
    for root, kind, tax_id, name in partners:
        if kind in ("2", "3") and (tax_id, name) != (None, None):
            own[root].add((tax_id, name))
        if kind == "1" and len(tax_id or "") == 14 and tax_id[:8] != root:
            owners[root].add(tax_id[:8])
    found = {}
    for root in {*own, *owners} - {None}:
        seen, level, depth = {root}, {root}, 0
        while level:
            for person in {p for company in level for p in own.get(company, ())}:
                found.setdefault((root, *person), depth)
            level = {o for company in level for o in owners.get(company, ())} - seen
            seen |= level
            depth += 1
    return found


def test_persons_behind_small_graphs(spark):
    company = lambda root: f"{root}000191"
    # Invented partners: a chain, a ring that is owned from outside, masked ids and missing names.
    rows = [("0000000A", "2", "***1**", "ANA"), ("0000000A", "2", "***1**", "ANA"), ("0000000A", "3", None, "BOB"), ("0000000A", "2", None, None),
            ("0000000B", "1", company("0000000A"), "A"), ("0000000C", "1", company("0000000B"), "B"), ("0000000C", "2", "***1**", "ANA"),
            ("0000000C", "2", "***1**", None), ("0000000D", "1", company("0000000C"), "C"), ("0000000D", "1", company("0000000A"), "A"),
            ("0000000X", "1", company("0000000Y"), "Y"), ("0000000Y", "1", company("0000000Z"), "Z"), ("0000000Z", "1", company("0000000X"), "X"),
            ("0000000Z", "2", "1", "ZOE"), ("0000000X", "1", company("0000000A"), "A"), ("0000000E", "1", company("0000000F"), "F"),
            (None, "2", "1", "ZOE"), ("0000000G", "1", company("0000000G"), "G"), ("0000000G", None, "1", "ZOE")]
    partners = spark.createDataFrame(rows, "CNPJ_BASICO string, COD_IDENTIFICADOR_SOCIO string, CNPJ_CPF_SOCIO string, NOME_SOCIO string")
    got = ops.persons_behind(partners).collect()
    want = _persons(rows)
    assert len(got) == len(want) and {tuple(r)[:3]: r.depth for r in got} == want
    assert want["0000000D", None, "BOB"] == 1 and want["0000000Y", "***1**", "ANA"] == 3
    assert ops.persons_behind(partners.limit(0)).count() == 0


def test_persons_behind_registry_companies(spark, mid_root):
    rows = duckdb.connect().execute(f"""
      SELECT DISTINCT CNPJ_BASICO, COD_IDENTIFICADOR_SOCIO, CNPJ_CPF_SOCIO, NOME_SOCIO
      FROM '{os.path.join(mid_root, "socios.parquet")}'""").fetchall()
    got = ownership.persons_behind_companies(spark, mid_root)
    assert got.columns == ["CNPJ_BASICO", "CNPJ_CPF_SOCIO", "NOME_SOCIO", "depth"]
    got = got.collect()
    want = _persons(rows)
    assert len(got) == len(want) and {tuple(r)[:3]: r.depth for r in got} == want
