"""Small synthetic input tables with deliberate data quality issues.

They contain nulls, non-finite and ragged vectors, a constant feature, extreme ids, malformed lines
and duplicate rows. They are also skewed: a single vector, lot, scanned bean and file each account
for a third or more of the rows.
"""

from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from clustermill.plans.inputs import SWEEP_SETS, TRIAL_SETS

N_BEANS = 2700
FEATURE_SCALES = np.logspace(5, -3, 16)
VARIETIES = ["ash", "Ash ", "\u00e9lm", "e\u0301lm", "fir", "it's", "oak", "", None]
# The last two names sort differently by code point than by UTF-16 code unit.
FILE_NAMES = ["b10", "b9", "b9", "b9", "B", "\uff5e", "\U0001fad8"]
MALFORMED_LINES = [
    "",
    " \t",
    "width,height,kind",
    "1;2;3",
    "1,2,3,NaN,x",
    "1,2,3,1e999,x",
    ",,,,",
]
SEASON_START = datetime(2025, 8, 3, 22, tzinfo=UTC)

COLUMN_TYPES = {
    "cluster_no": pa.int32(),
    "tray_no": pa.int32(),
    "label": pa.int32(),
    "embedding": pa.list_(pa.float32()),
}


def write_tables(output_dir):
    """Write every input table to ``output_dir`` as Parquet."""
    for name, columns in _TableGenerator().by_name().items():
        arrays = {
            key: pa.array(list(values), COLUMN_TYPES.get(key))
            for key, values in columns.items()
        }
        pq.write_table(pa.table(arrays), f"{output_dir}/{name}.parquet")


class _TableGenerator:
    def __init__(self):
        self.random = np.random.default_rng(11)
        self.centres = self.random.uniform(-1, 2, (7, 16))
        self.ids = [-(2**63), 2**63 - 1, *range(-999, 3 * N_BEANS, 3)][:N_BEANS]
        self.kinds = self.random.choice(7, N_BEANS, p=np.arange(7, 0, -1) / 28)

    def by_name(self):
        lot_ids = [0] * 20 + [*range(-5, 30), None]
        varieties = [VARIETIES[class_id] for class_id in self.kinds[::2]]
        flowers = self.vectors(self.kinds[:300] % 3)[:, 7:11] / FEATURE_SCALES[7:11]
        embeddings = np.tile(self.vectors(self.kinds[:120]) / FEATURE_SCALES, 4)
        return {
            "bean_points": {
                "point_id": self.ids,
                "lot_id": [*range(100, 110), *self.any_of(lot_ids, N_BEANS - 10)],
                "measured_at": self.times(N_BEANS),
                "mass_g": self.any_of(
                    [0.2] * 20 + [3.0] * 5 + [None, 0, -1, nan, inf], N_BEANS
                ),
                "features": self.damaged(self.with_copies(self.vectors(self.kinds))),
            },
            "bean_labels": {
                "point_id": [*self.ids[::2], 1],
                "variety": self.sometimes(VARIETIES, [*varieties, ""]),
            },
            "sorter_bins": {
                "point_id": [*self.ids[20:], 1],
                "cluster_no": [
                    40,
                    *self.sometimes([None, -1], self.kinds[21:] * 2 - 1),
                    3,
                ],
            },
            "point_requests": {
                "request_id": range(90),
                "point_id": self.any_of([*self.ids[:20], *[0] * 12, 1, None], 90),
            },
            "bean_scans": self.scans(400),
            "bean_lines": self.lines(self.vectors(self.kinds[:500])),
            "flower_lines": self.lines(flowers),
            "flower_specimens": {
                "specimen_id": self.ids[:300],
                "sepal_length": self.sometimes([None, nan, inf], flowers[:, 0]),
                "sepal_width": flowers[:, 1],
                "petal_length": flowers[:, 2],
                "petal_width": flowers[:, 3],
                "species": self.sometimes(
                    [None], [VARIETIES[k] for k in self.kinds[:300] % 3]
                ),
                "tray_no": [9, *self.sometimes([None], self.kinds[1:300] % 3)],
            },
            "embeddings": {
                "vec_id": self.ids[:120],
                "embedding": self.damaged(embeddings),
                "label": self.sometimes([None], self.kinds[:120]),
            },
            "start_centroids": self.centroid_sets(),
            "customer": {"c_custkey": self.ids[:150]},
            "orders": self.orders(900),
        }

    def any_of(self, values, n):
        return [values[i] for i in self.random.integers(len(values), size=n)]

    def sometimes(self, replacements, values):
        return [
            self.any_of(replacements, 1)[0] if self.random.random() < 0.05 else v
            for v in values
        ]

    def times(self, n):
        hours = self.random.integers(0, 400, n)
        return self.sometimes(
            [None], [SEASON_START + timedelta(hours=int(hour)) for hour in hours]
        )

    def vectors(self, class_ids):
        vectors = (
            self.centres[class_ids]
            + 0.3 * self.random.standard_t(4, (len(class_ids), 16))
        ) * FEATURE_SCALES
        vectors[:, 5] = 2.5
        vectors[::50, 15] = 0
        return vectors

    def with_copies(self, vectors):
        vectors[::3] = vectors[0]
        return vectors

    def damaged(self, vectors):
        rows = vectors.tolist()
        tail = rows[5][1:]
        rows[4:12] = [
            None,
            [],
            tail,
            tail * 40,
            *([invalid, *tail] for invalid in (None, nan, inf, -inf)),
        ]
        return rows

    def delivered(self, columns, n):
        """Shuffle the rows, duplicating some once and one many times."""
        indices = self.random.permutation(
            [*range(n), *range(0, n, 9), *[17] * (n // 2)]
        )
        return {name: [values[i] for i in indices] for name, values in columns.items()}

    def scans(self, n):
        scans = {
            "scan_id": self.ids[:n],
            "point_id": self.any_of([*self.ids[:100], *[0] * 60, 1, 2, None], n),
            "station": self.any_of(["north", "North", "north ", "", None], n),
            "scanned_at": self.times(n),
            "received_at": [SEASON_START + timedelta(hours=i) for i in range(n)],
            "features": self.damaged(self.vectors(self.kinds[:n])),
        }
        return self.delivered(scans, n)

    def orders(self, n):
        """Generate orders. A third belong to one customer, and the latest has an unknown customer key."""
        hours = self.random.integers(0, 9_000, n).tolist()
        dates = [datetime(1969, 9, 1) + timedelta(hours=hour) for hour in hours]
        return {
            "o_custkey": [
                1,
                *self.any_of([*self.ids[:120], *[self.ids[5]] * 60, 1, None], n),
            ],
            "o_totalprice": [
                1,
                *self.sometimes([None, nan, -inf], self.random.normal(50, 99, n)),
            ],
            "o_orderdate": [datetime(2001, 1, 1), *self.sometimes([None], dates)],
        }

    def lines(self, vectors):
        labels = self.any_of(VARIETIES[:-1], len(vectors))
        rows = zip(self.with_copies(vectors.copy()).tolist(), labels, strict=True)
        texts = self.sometimes(
            MALFORMED_LINES, [f"{str(row)[1:-1]},{label}" for row, label in rows]
        )
        lines = {
            "file_name": self.any_of(FILE_NAMES, len(texts)),
            "line_no": range(1, 7 * len(texts), 7),
            "line_text": texts,
        }
        return self.delivered(lines, len(texts))

    def centroid_sets(self):
        sizes = {"house": 7, "draft": 9, "fine": 200} | dict.fromkeys(TRIAL_SETS, 7)
        sizes |= {name: k for k, name in enumerate(SWEEP_SETS, start=2)}
        sets = {
            name: self.vectors(self.random.integers(7, size=k))
            for name, k in sizes.items()
        }
        sets["draft"][3], sets["draft"][8] = sets["draft"][1], 1000 * FEATURE_SCALES
        rows = [
            (name, *entry)
            for name, centroids in sets.items()
            for entry in enumerate(centroids)
        ]
        return dict(
            zip(("set_name", "cluster_no", "centroid"), zip(*rows), strict=True)
        )
