"""SQL generation for catalog views over a stored table's Parquet folders."""

from collections import defaultdict

from starloom.schemas import Columns
from starloom.sources.release import KEY, REVISION, Release
from starloom.sources.tables import empty_table_sql


def view_sql(release: Release, table: str) -> str:
    """Build a SQL query equivalent to ``release.read(table)``."""
    metadata = release.describe(table)
    if not metadata.retractions:
        return _rows_sql(release, table, metadata.columns)
    subquery = _rows_sql(release, table, {**metadata.columns, REVISION: "bigint"})
    return f"""
        SELECT {", ".join(f"`{name}`" for name in metadata.columns)}
        FROM ({subquery}) AS written
        ANTI JOIN {_files_sql(release, table, metadata.retractions)} AS retracted
            ON {metadata.keyed_by} = {KEY} AND coalesce(written.{REVISION}, 0) < retracted.{REVISION}
    """


def _rows_sql(release: Release, table: str, columns: Columns) -> str:
    metadata = release.describe(table)
    folder_groups = defaultdict(list)
    for folder in metadata.folders:
        folder_groups[tuple(metadata.lacking.get(folder, ()))].append(folder)

    def build_select(missing_cols: tuple[str, ...]) -> str:
        exprs = (
            (
                f"CAST(NULL AS {dtype}) AS `{name}`"
                if name in missing_cols
                else f"`{name}`"
            )
            for name, dtype in columns.items()
        )
        return f"SELECT {', '.join(exprs)} FROM {_files_sql(release, table, folder_groups[missing_cols])}"

    return " UNION ALL ".join(map(build_select, folder_groups)) or empty_table_sql(
        columns
    )


def _files_sql(release: Release, table: str, folders: list[str]) -> str:
    # Spark logs a warning whenever it resolves a glob, so use a literal path for a single folder.
    pattern = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
    path = f"{release.root}/{table}/{pattern}".replace("`", "``")
    return f"parquet.`{path}`"
