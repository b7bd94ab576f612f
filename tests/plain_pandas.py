"""Single-node reference implementations of bars, returns and connected components, for checks SQL cannot express."""

from collections import defaultdict

import numpy as np
import pandas as pd

from wickline.sources.tables import DAILY_PRICES


def bars(data_dir: str, column: str) -> pd.DataFrame:
    """Return the last row with a finite, positive `column` per ticker and day, with its return and bar index."""
    df = pd.read_parquet(DAILY_PRICES.path(data_dir)).dropna(
        subset=["ticker", "trade_ts"]
    )
    df = df[np.isfinite(df[column]) & (df[column] > 0)].assign(
        trade_date=lambda d: d.trade_ts.dt.date
    )
    df = df.sort_values(["ticker", "trade_date", "row_id"]).drop_duplicates(
        ["ticker", "trade_date"], keep="last"
    )
    grouped = df.groupby("ticker")[column]
    return df.assign(
        previous=grouped.shift(),
        change=df[column] / grouped.shift() - 1,
        earlier_bars=grouped.cumcount(),
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def find_connected_components(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components that have at least two nodes."""
    component_by_node = defaultdict(frozenset)
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst] | {src, dst}
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}
