"""Usage reports and exact percentiles against plain Python versions."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from callscope.operators.percentiles import percentiles
from callscope.plans import jobs
from callscope.sources.tables import Tables


def test_percentiles_match_numpy(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 5, rng.randrange(1 << 26)])) for _ in range(2_000)]
    rows += [("one", 7), ("none", None)]
    got = percentiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"p50": 0.5, "p95": 0.95}).collect()
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    assert {r["k"]: (r["p50"], r["p95"]) for r in got} == {
        k: pytest.approx(tuple(np.percentile(v, [50, 95]))) for k, v in groups.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_resent_context_adds_up_the_histories(spark, data_root, name):
    base = os.path.join(data_root, name)
    p = jobs.Pipeline(spark, base)
    models = {r["id"]: (r["provider"], r["model"]) for r in p.conversations.collect()}
    histories = defaultdict(list)
    for r in jobs.conversation_context(spark, base).selectExpr(
            "conversation_id", "position", "aggregate(history, 0L, (n, m) -> n + coalesce(length(m.content), 0)) AS chars").collect():
        histories[r["conversation_id"]].append((r["position"], r["chars"]))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for conversation, turns in histories.items():
        sizes = [chars for _, chars in sorted(turns)]
        row = want[models[conversation]]
        row[0] += len(sizes)
        row[1] += sum(sizes)
        row[2] += sum(sizes[:-1])
        row[3] = max(row[3], *sizes)
    got = {(r["provider"], r["model"]): [r["turns"], r["sent_chars"], r["resent_chars"], r["longest_chars"]]
           for r in jobs.resent_context_report(spark, base).collect()}
    assert got == dict(want) and got


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_token_speed_matches_plain_python(spark, data_root, name):
    base = os.path.join(data_root, name)
    folded = {r["call_id"]: r for r in jobs.fold_streamed_calls(spark, base).collect()}
    times = defaultdict(list)
    for r in jobs.extract_stream_chunks(spark, base).selectExpr("call_id", "delta", "unix_micros(received_at) AS at").collect():
        if r["delta"]:
            times[r["call_id"]].append(r["at"])
    want = defaultdict(lambda: ([], []))
    for r in Tables(spark, base).provider_captures.where("is_streaming").select("call_id", "provider", "model").collect():
        call = folded.get(r["call_id"])
        if call and call["status"] == "success" and call["chunk_count"]:
            at = sorted(times[r["call_id"]])
            speeds, pauses = want[r["provider"], r["model"]]
            pauses.append(max([b - a for a, b in zip(at, at[1:])], default=0) / 1e6)
            if call["completion_tokens"] is not None and at[-1] > at[0]:
                speeds.append(call["completion_tokens"] * 1e6 / (at[-1] - at[0]))
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.token_speed_report(spark, base).collect()}
    assert got.keys() == want.keys() and got
    for key, (speeds, pauses) in want.items():
        assert got[key] == (len(pauses), len(speeds), pytest.approx(np.median(speeds)) if speeds else None,
                            pytest.approx(np.percentile(pauses, 95)), pytest.approx(max(pauses)))


def test_token_speed_reads_the_fragments_once(spark, sf001):
    # The report is left with the written figures of each call.
    plan = jobs.token_speed_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "stream_fragments.parquet" not in plan and "/calls" in plan
