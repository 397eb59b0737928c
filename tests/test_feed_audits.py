"""Feed audits against their DuckDB SQL, and the approximate profiles against exact counts."""

import pytest

from ledgerline.plans import feed_audits as fa
from ledgerline.plans.feeds import PROPOSAL_KEY_SQL
from tests.compare import assert_same, duck

CASES = [
    (fa.feed_token_profile, fa.FEED_TOKEN_PROFILE_SQL),
    (fa.control_char_audit, fa.CONTROL_CHAR_AUDIT_SQL),
    (fa.lead_client_repeats, fa.LEAD_CLIENT_REPEATS_SQL),
    (fa.lead_person_orphans, fa.LEAD_PERSON_ORPHANS_SQL),
    (fa.proposal_lines_without_order, fa.PROPOSAL_LINES_WITHOUT_ORDER_SQL),
    (fa.lead_contact_rollup, fa.LEAD_CONTACT_ROLLUP_SQL),
    (fa.lead_note_timeline, fa.LEAD_NOTE_TIMELINE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_odd_matches_sql(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)


def test_profile_approx_within_bounds(spark, sf001):
    got = {r.column_name: r for r in fa.feed_profile_approx(spark, sf001).collect()}
    exact = duck(sf001).execute(fa.FEED_PROFILE_APPROX_SQL).fetchall()
    assert set(got) == {r[0] for r in exact}
    for name, distinct, nulls in exact:
        assert got[name].n_null == nulls
        assert abs(got[name].approx_distinct - distinct) <= 0.05 * distinct


def test_group_size_quantiles_within_rank_error(spark, sf001):
    sizes = sorted(r[0] for r in duck(sf001).execute(
        f"SELECT count(*) FROM proposal_line GROUP BY {PROPOSAL_KEY_SQL}").fetchall())
    g = len(sizes)
    rows = {r.q: r.lines for r in fa.group_size_quantiles_approx(spark, sf001).collect()}
    assert set(rows) == {0.5, 0.9, 0.99, 1.0}
    assert rows[1.0] == sizes[-1]
    for q, lines in rows.items():
        ok = [p for p, s in enumerate(sizes) if s == lines and abs(p - q * (g - 1)) <= 0.01 * g]
        assert ok, (q, lines)


def test_heavy_keys_bounds(spark, sf001):
    con = duck(sf001)
    n = con.execute("SELECT count(*) FROM proposal_line").fetchone()[0]
    counts = dict(con.execute(f"SELECT {PROPOSAL_KEY_SQL}, count(*) FROM proposal_line GROUP BY 1").fetchall())
    got = {r.proposal_key: r.approx_lines for r in fa.heavy_proposal_keys(spark, sf001).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, v in got.items():
        assert abs(v - counts[k]) <= 0.01 * counts[k]
