"""Comparison of Spark results with reference SQL results."""

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def rows_of(df):
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql, cols):
    res = con.execute(sql).fetchdf()
    res = res[cols]
    out = []
    for rec in res.itertuples(index=False):
        vals = []
        for v in rec:
            try:
                import pandas as pd

                if v is None or (not isinstance(v, str) and pd.isna(v)):
                    v = None
            except (TypeError, ValueError):
                pass
            if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
                v = v.tolist()
            if hasattr(v, "to_pydatetime"):
                v = v.to_pydatetime()
            if hasattr(v, "item") and not isinstance(v, str):
                v = v.item()
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same(df, con, sql):
    got = rows_of(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]


def shuffled_rows(df) -> int:
    """Run the query and count the rows that it writes to its shuffles."""
    df.collect()
    nodes, rows = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind in ("ShuffleQueryStageExec", "BroadcastQueryStageExec"):
            nodes.append(node.plan())
        else:
            if kind == "ShuffleExchangeExec":
                rows += node.metrics().apply("shuffleRecordsWritten").value()
            children = node.children()
            nodes += [children.apply(i) for i in range(children.size())]
    return rows
