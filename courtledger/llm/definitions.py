"""DuckDB SQL reference implementations of selected corpus queries, used as test oracles."""

from pathlib import Path


def _read_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


WARC_ROUND_TRIP = _read_sql("warc_round_trip")
JACCARD_COMPONENTS = _read_sql("jaccard_components")
BENCHMARK_CONTAMINATION = _read_sql("benchmark_contamination")
