"""Column-level reshaping shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def project_rename(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                   rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all when None), drop ``drop``, rename by ``rename``; absent names are ignored."""
    cols = [c for c in (keep or df.columns) if c in df.columns and c not in (drop or [])]
    out = df.select(*[f"`{c}`" for c in cols])
    present = {old: new for old, new in (rename or {}).items() if old in out.columns}
    return out.withColumnsRenamed(present) if present else out
