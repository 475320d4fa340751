"""Abandoned carts: late events, restarts and the whole stream against a batch calculation."""

import json
import os
from datetime import datetime, timedelta

import duckdb
import pyarrow.parquet as pq
import pytest

from larder.sources.tables import SCHEMAS, Tables
from larder.streaming import carts
from tests.conftest import normalize

ABANDONED = """
with e as (select distinct on (event_id) event_id, session_id, event_timestamp ts,
             case when json_valid(event_details) then event_details end d from website_activity),
k as (select *, json_extract_string(d, '$.event') event, json_extract_string(d, '$.recipe_id') recipe from e),
a as (select session_id, recipe, max((ts, event_id)) added from k
      where event = 'add_to_cart' and recipe is not null and session_id is not null group by all),
s as (select session_id, max(ts) last, max(case when event = 'checkout' then (ts, event_id) end) paid,
        max_by(v.customer_id, (ts, k.event_id)) filter (v.customer_id is not null) customer
      from k left join event_visitor v using (event_id) group by session_id)
select session_id, recipe, added[1], customer, email
from a join s using (session_id) left join (select distinct * from customer_data) c on c.customer_id = customer
where (paid is null or added > paid) and last <= (select max(ts) from e) - interval 1 hour
"""


def at(minute):
    return datetime(2024, 3, 1) + timedelta(minutes=minute)


def event(number, session, minute, name, **fields):
    return number, session, at(minute), json.dumps({"event": name, **fields}), at(minute)


@pytest.fixture
def job(spark, tmp_path):
    """Lands a file of events, runs the job from where it stopped and returns the reminders."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    static = Tables(spark, frames={
        "event_visitor": spark.createDataFrame([(1, 7, None), (2, 7, 70), (12, 8, 99)], SCHEMAS["event_visitor"]),
        "customer_data": spark.createDataFrame([(70, "f", "l", "a@b")] * 2, SCHEMAS["customer_data"])})

    def run(*events):
        if events:
            spark.createDataFrame(events, SCHEMAS["website_activity"]).coalesce(1).write.parquet(str(tmp_path / "new"))
            part = next(f for f in os.listdir(tmp_path / "new") if f.endswith(".parquet"))
            os.rename(tmp_path / "new" / part, inbox / f"website_activity_{len(os.listdir(inbox))}.parquet")
            os.rename(tmp_path / "new", tmp_path / f"old{len(os.listdir(inbox))}")
        rows = carts.stream_abandoned_carts(spark, str(inbox), static=static, output=str(tmp_path / "out"),
                                            checkpoint=str(tmp_path / "progress")).collect()
        return {(r.session_id, r.recipe_id): (r.added_at, r.customer_id, r.email) for r in rows}
    return run


def test_late_events_withdraw_reminders(job):
    first = [event(1, "a", 0, "add_to_cart", recipe_id=5), event(2, "a", 1, "add_to_cart", recipe_id="6"),
             event(3, "b", 5, "add_to_cart", recipe_id="5"), event(4, None, 5, "add_to_cart", recipe_id="5")]
    assert job(*first) == {}
    # Time runs out for a without any event of its own, but not yet for b.
    a5, a6 = {("a", "5"): (at(0), 70, "a@b")}, {("a", "6"): (at(1), 70, "a@b")}
    assert job(event(5, "c", 62, "login")) == a5 | a6
    assert job() == a5 | a6
    # A checkout that arrives late pays for what was added before it.
    b = {("b", "5"): (at(5), None, None)}
    late = (6, "a", at(0), json.dumps({"event": "checkout"}), at(70))
    assert job(late, event(7, "c", 65, "login")) == a6 | b
    assert job(*first, late) == a6 | b
    # A session that goes on is not abandoned until it is idle again.
    assert job(event(8, "a", 66, "search")) == b
    assert job(event(12, "b", 66, "checkout"), event(9, "c", 126, "login")) == {("a", "6"): (at(1), 70, "a@b")}


def test_a_replayed_batch_changes_nothing(spark, job, tmp_path):
    job(event(1, "a", 0, "add_to_cart", recipe_id=5))
    before = job(event(5, "c", 100, "login"))
    out, customers = str(tmp_path / "out"), spark.createDataFrame([(70, "a@b")], "customer_id long, email string")
    carts.decide(spark, customers, out, 1, timedelta(hours=1))
    assert job() == before and len(before) == 1


def test_stream_equals_batch_calculation(spark, sf001, tmp_path):
    table = pq.read_table(os.path.join(sf001, "website_activity.parquet")).sort_by("received_at")
    (tmp_path / "inbox").mkdir()
    cuts = [0, 9_000, 20_000, table.num_rows]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(table.slice(a, b - a), tmp_path / "inbox" / f"website_activity_{i}.parquet")
        found = carts.stream_abandoned_carts(
            spark, str(tmp_path / "inbox"), static=Tables(spark, sf001), output=str(tmp_path / "out"),
            checkpoint=str(tmp_path / "progress"), max_files_per_trigger=1)
    con = duckdb.connect()
    for name in ("website_activity", "event_visitor", "customer_data"):
        con.execute(f"create view {name} as select * from read_parquet('{sf001}/{name}.parquet')")
    want = con.execute(ABANDONED).fetchall()
    assert normalize([tuple(r) for r in found.collect()]) == normalize(want) and len(want) > 100
