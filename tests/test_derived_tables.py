"""Derived report tables against brute-force Python over their inputs (odd tables)."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from table_files import data_root
from evident.plans import queries


def _dir():
    return str(data_root() / "odd")


def test_studies_affected_by_release(spark):
    changed = {(r.build, r.hgvs_id) for r in queries.verdict_changes_between_releases(spark, _dir()).collect()}
    lines = queries.clean_input_lines(spark, _dir()).where(F.col("hgvs_id").isNotNull()).collect()
    per_study = defaultdict(lambda: [set(), 0])
    for r in lines:
        if (r.build, r.hgvs_id) in changed:
            per_study[r.study_id][0].add(r.hgvs_id)
            per_study[r.study_id][1] += 1
    want = {s: (len(v[0]), v[1]) for s, v in per_study.items()}
    got = {r.study_id: (r.n_changed_variants, r.n_lines) for r in queries.studies_affected_by_release(spark, _dir()).collect()}
    assert got == want


def test_label_shares(spark):
    counts = [r for r in queries.counts_by_variant_label(spark, _dir()).collect() if r.label.lower() != "unreported"]
    totals = Counter()
    for r in counts:
        totals[r.study_id] += r.n_variants
    want = {(r.study_id, r.label): (r.n_variants, f"{r.label} ({r.n_variants})", totals[r.study_id]) for r in counts}
    got = {(r.study_id, r.label): (r.n_variants, r.label_text, r.grand_total)
           for r in queries.label_shares(spark, _dir()).collect()}
    assert got == want


def test_top_gene_categories(spark):
    top = {(r.study_id, r.gene) for r in queries.top_genes(spark, _dir()).collect()}
    sums = Counter()
    orders = {}
    for r in queries.counts_by_gene(spark, _dir()).collect():
        if (r.study_id, r.gene) in top:
            sums[(r.study_id, r.category)] += r.n_variants
            orders[(r.study_id, r.category)] = r.sort_order
    want = {k: (orders[k], n) for k, n in sums.items() if n > 0}
    got = {(r.study_id, r.category): (r.sort_order, r.n_variants)
           for r in queries.top_gene_categories(spark, _dir()).collect()}
    assert got == want


def test_strongest_hits(spark):
    lines = queries.clean_input_lines(spark, _dir()).where(F.col("p_value").isNotNull()).collect()
    by_study = defaultdict(list)
    for r in lines:
        by_study[r.study_id].append(r)
    verdicts = defaultdict(list)
    for r in queries.annotated_summary(spark, _dir()).collect():
        verdicts[(r.study_id, r.line_no)].append(r.clinical_significance)
    want = Counter()
    for study, rows in by_study.items():
        for position, r in enumerate(sorted(rows, key=lambda x: (x.p_value, x.line_no))[:100], start=1):
            for v in verdicts[(study, r.line_no)]:
                want[(study, r.line_no, v, position)] += 1
    got = Counter((r.study_id, r.line_no, r.clinical_significance, r.position)
                  for r in queries.strongest_hits_with_verdict(spark, _dir()).collect())
    assert got == want


def test_approx_top_conditions_estimates(spark):
    exact = Counter()
    seen = set()
    for r in queries.flatten_evidence(spark, _dir()).where(F.col("condition").isNotNull()).collect():
        key = (r.condition, r.build, r.hgvs_id)
        if key not in seen:
            seen.add(key)
            exact[r.condition] += 1
    got = queries.approx_top_conditions(spark, _dir()).collect()
    assert len(got) == min(25, len(exact))
    for r in got:
        n = exact[r.condition]
        assert abs(r.approx_variants - n) <= max(1, 0.05 * n)
    # Every condition clearly above the returned cut-off is returned.
    cut = min(r.approx_variants for r in got)
    names = {r.condition for r in got}
    assert all(c in names for c, n in exact.items() if n > cut * 1.1 + 1)


def test_pinned_condition_order(spark):
    groups = defaultdict(set)
    for r in queries.counts_by_condition(spark, _dir()).collect():
        groups[r.study_id].add(r.condition)
    want = {}
    for study, names in groups.items():
        pinned = [c for c in ("not provided", "not specified") if c in names]
        if pinned:
            rest = sorted((c for c in names if c not in pinned), reverse=True)
            order = pinned + rest
        else:
            order = sorted(names)
        for i, c in enumerate(order, start=1):
            want[(study, c)] = i
    got = {(r.study_id, r.condition): r.position for r in queries.pinned_condition_order(spark, _dir()).collect()}
    assert got == want


def test_ranked_label_set(spark):
    dim = {r.lookup_key: r.sort_order for r in queries.alias_dimension(spark, _dir()).collect()}

    def rank(label):
        if label in dim:
            return dim[label]
        return dim.get(label.lower())

    want = {}
    for r in queries.label_set_per_variant(spark, _dir()).collect():
        ordered = sorted(r.labels, key=lambda x: (rank(x) if rank(x) is not None else 24, x))
        want[(r.build, r.hgvs_id)] = (ordered, [x for x in ordered if rank(x) is not None])
    got = {(r.build, r.hgvs_id): (list(r.ranked_labels), list(r.known_labels))
           for r in queries.ranked_label_set(spark, _dir()).collect()}
    assert got == want


def test_gene_count_matrix_matches_long_counts(spark):
    long = queries.counts_by_gene(spark, _dir()).collect()
    matrix = queries.gene_count_matrix(spark, _dir())
    categories = matrix.columns[3:]
    cells = {(r.study_id, r.gene, r.category): r.n_variants for r in long}
    totals = {(r.study_id, r.gene): r.total for r in long}
    rows = matrix.collect()
    assert len(rows) == len(totals)
    for r in rows:
        assert r["Total"] == totals[(r.study_id, r.gene)]
        for c in categories:
            assert r[c] == cells.get((r.study_id, r.gene, c), 0)


def test_pathogenic_share_by_gene(spark):
    stats = {(r.build, r.hgvs_id): r for r in queries.variant_stats(spark, _dir()).collect()}
    genes = {(r.build, r.hgvs_id, r.gene_symbol)
             for r in queries.flatten_evidence(spark, _dir()).where(F.col("gene_symbol").isNotNull()).collect()}
    acc = defaultdict(lambda: [0, 0, 0])
    for build, hgvs_id, gene in genes:
        s = stats[(build, hgvs_id)]
        a = acc[(build, gene)]
        a[0] += 1
        a[1] += int(bool(s.patho_any))
        a[2] += int(bool(s.patho_all))
    want = {k: (v[0], v[1], v[2], v[1] / v[0]) for k, v in acc.items()}
    got = {(r.build, r.gene_symbol): (r.n_variants, r.n_patho_any, r.n_patho_all, r.share_any)
           for r in queries.pathogenic_share_by_gene(spark, _dir()).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:3] == v[:3] and abs(got[k][3] - v[3]) < 1e-9


def test_conflicts_by_gene(spark):
    genes = defaultdict(set)
    for r in queries.flatten_evidence(spark, _dir()).where(F.col("gene_symbol").isNotNull()).collect():
        genes[(r.build, r.hgvs_id)].add(r.gene_symbol)
    conf = {(r.build, r.hgvs_id, r.condition) for r in queries.flag_conflicting_condition(spark, _dir()).collect()}
    dup = {(r.build, r.hgvs_id, r.condition) for r in queries.flag_duplicated_condition(spark, _dir()).collect()}
    acc = defaultdict(lambda: (set(), set(), set()))
    for kind, flags in ((0, conf), (1, dup)):
        for build, hgvs_id, condition in flags:
            for g in genes.get((build, hgvs_id), ()):
                a = acc[(build, g)]
                a[kind].add((hgvs_id, condition))
                a[2].add(hgvs_id)
    want = {k: (len(v[0]), len(v[1]), len(v[2])) for k, v in acc.items()}
    got = {(r.build, r.gene_symbol): (r.n_conflicting, r.n_duplicated, r.n_variants_flagged)
           for r in queries.conflicts_by_gene(spark, _dir()).collect()}
    assert got == want


def test_counts_by_rcv_label(spark):
    from evident.functions.labels import DISPLAY_REWRITES

    def shown(label):
        t = label.strip()
        for old, new in DISPLAY_REWRITES:
            t = t.replace(old, new)
        t = t[:1].upper() + t[1:].lower()
        return t.replace("/ likely", "/ Likely")

    pairs = {(r.study_id, r.build, r.hgvs_id) for r in queries.annotated_summary(spark, _dir()).collect()
             if r.hgvs_id is not None}
    by_variant = defaultdict(set)
    for r in queries.flatten_evidence(spark, _dir()).where(F.col("label").isNotNull()).collect():
        by_variant[(r.build, r.hgvs_id)].add((shown(r.label), r.accession))
    variants, accs = defaultdict(set), defaultdict(set)
    for study, build, hgvs_id in pairs:
        for label, accession in by_variant.get((build, hgvs_id), ()):
            variants[(study, label)].add(hgvs_id)
            if accession is not None:
                accs[(study, label)].add((hgvs_id, accession))
    want = {k: (len(v), len(accs[k])) for k, v in variants.items()}
    got = {(r.study_id, r.label): (r.n_variants, r.n_pairs) for r in queries.counts_by_rcv_label(spark, _dir()).collect()}
    assert got == want


def test_variant_collapse_lists(spark):
    acc = defaultdict(lambda: (set(), set(), set(), set()))
    for r in queries.flatten_evidence(spark, _dir()).collect():
        a = acc[(r.build, r.hgvs_id)]
        for i, v in enumerate((r.gene_symbol, r.rsid, r.condition, r.accession)):
            if v is not None:
                a[i].add(v)
    want = {k: (sorted(v[0]), sorted(v[1]), sorted(v[2]), len(v[3])) for k, v in acc.items()}
    got = {(r.build, r.hgvs_id): (list(r.gene_symbols), list(r.rsids), list(r.conditions), r.n_accessions)
           for r in queries.variant_collapse(spark, _dir()).collect()}
    assert got == want


def test_flag_duplicated_condition_entries(spark):
    rows = queries.flatten_evidence(spark, _dir()).collect()
    names = defaultdict(set)
    accs = defaultdict(set)
    for r in rows:
        if r.condition is not None and r.accession is not None:
            names[(r.build, r.hgvs_id, r.accession)].add(r.condition)
            accs[(r.build, r.hgvs_id, r.condition)].add(r.accession)
    want = {
        k: {a: "; ".join(sorted(names[(k[0], k[1], a)])) for a in v}
        for k, v in accs.items() if len(v) >= 2
    }
    got = {(r.build, r.hgvs_id, r.condition): dict(r.entries)
           for r in queries.flag_duplicated_condition(spark, _dir()).collect()}
    assert got == want


def test_approx_variants_by_gene(spark):
    exact = defaultdict(set)
    for r in queries.flatten_evidence(spark, _dir()).where(F.col("gene_symbol").isNotNull()).collect():
        exact[(r.build, r.gene_symbol)].add(r.hgvs_id)
    got = {(r.build, r.gene_symbol): r.approx_variants for r in queries.approx_variants_by_gene(spark, _dir()).collect()}
    assert got.keys() == exact.keys()
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= max(1, 0.05 * len(ids))


def test_genome_ordered_summary(spark):
    import re

    def rank(chrom):
        c = re.sub(r"^chr", "", chrom.strip().lower())
        if c.isdigit():
            return int(c)
        return {"x": 24, "y": 25, "mt": 26}.get(c, 30)

    best = {}
    for r in queries.clean_input_lines(spark, _dir()).where(F.col("hgvs_id").isNotNull()).collect():
        key = (r.study_id, r.hgvs_id)
        cur = best.get(key, (1 << 30, 1 << 62))
        best[key] = (min(cur[0], rank(r.chrom)), min(cur[1], r.pos))
    by_study = defaultdict(list)
    for (study, hgvs_id), (rk, pos) in best.items():
        by_study[study].append((rk, pos, hgvs_id))
    want = {}
    for study, items in by_study.items():
        for i, (rk, pos, hgvs_id) in enumerate(sorted(items), start=1):
            want[(study, hgvs_id)] = (rk, pos, i)
    got = {(r.study_id, r.hgvs_id): (r.chrom_rank, r.pos, r.order_index)
           for r in queries.genome_ordered_summary(spark, _dir()).collect()}
    assert got == want


def test_condition_count_matrix_matches_long_counts(spark):
    long = queries.counts_by_condition(spark, _dir()).collect()
    matrix = queries.condition_count_matrix(spark, _dir())
    assert matrix.columns[:3] == ["study_id", "condition", "Total"]
    categories = matrix.columns[3:]
    cells = {(r.study_id, r.condition, r.category): r.n_variants for r in long}
    totals = {(r.study_id, r.condition): r.total for r in long}
    rows = matrix.collect()
    assert len(rows) == len(totals)
    for r in rows:
        assert r["Total"] == totals[(r.study_id, r.condition)]
        assert all(r[c] == cells.get((r.study_id, r.condition, c), 0) for c in categories)
