"""What happened around a moment: sums per item in the span before it against the span after it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Sums that one slice of items holds for all moments.
SLICE = 2_000_000


def sums_around(times: np.ndarray, items: np.ndarray, amounts: np.ndarray, moments: np.ndarray, span: int):
    """For slices of items: (sums before, sums after), each of shape (amounts, moments, items).

    ``items`` are numbered from 0. Before is [moment - span, moment), after is
    [moment, moment + span). Running sums are kept where a span begins or ends,
    so a row is visited once and not once for every moment near it.
    """
    cuts = np.unique(np.concatenate([moments - span, moments, moments + span]))
    low, mid, high = (np.searchsorted(cuts, moments + shift) for shift in (-span, 0, span))
    place = np.searchsorted(cuts, times, "right")  # counts at this cut and all later ones
    width = max(1, SLICE // (len(cuts) + 1))
    for first in range(0, int(items.max(initial=-1)) + 1, width):
        here = (items >= first) & (items < first + width)
        many = min(width, int(items.max()) + 1 - first)
        at = place[here] * many + items[here] - first
        running = np.stack([np.bincount(at, a[here], (len(cuts) + 1) * many).reshape(-1, many).cumsum(axis=0) for a in amounts])
        yield running[:, mid] - running[:, low], running[:, high] - running[:, mid]


def trading_around(news: pa.Table, trades: pa.Table, span: int) -> pa.Table:
    """Volumes and mean price change around each piece of news, from one industry's trades near it.

    ``news`` has ``moment``, ``trades`` has ``at``, ``symbol``, ``shares`` and ``value``; times are whole microseconds.
    """
    moments = news["moment"].to_numpy()
    codes = pa.array(trades["symbol"].to_pylist(), pa.string()).dictionary_encode().indices.to_numpy().astype(np.int64)
    amounts = np.stack([trades[c].to_numpy().astype(np.float64) for c in ("shares", "value")])
    volumes, change, both = np.zeros((2, len(moments))), np.zeros(len(moments)), np.zeros(len(moments), np.int64)
    for before, after in sums_around(trades["at"].to_numpy(), codes, amounts, moments, span):
        volumes += before[0].sum(axis=1), after[0].sum(axis=1)
        met = (before[0] > 0) & (after[0] > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            percent = (after[1] / after[0] / (before[1] / before[0]) - 1) * 100
        change += np.where(met, percent, 0).sum(axis=1)
        both += met.sum(axis=1)
    mean = pa.array(change / np.maximum(both, 1), mask=both == 0)
    return news.drop_columns(["bucket", "moment"]).append_column("volume_before", pa.array(volumes[0].astype(np.int64))).append_column(
        "volume_after", pa.array(volumes[1].astype(np.int64))).append_column("price_change", mean)
