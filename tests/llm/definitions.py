"""Run the reference SQL for a corpus query in DuckDB."""

from pathlib import Path

import duckdb


def run_reference_sql(data_dir: str | Path, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for path in map(
            Path(data_dir).joinpath, ("documents.parquet", "embeddings.parquet")
        ):
            if path.exists():
                connection.read_parquet(str(path)).create_view(path.stem)
        return sorted(connection.sql(statement).fetchall())
