"""Integrity checks that verify landed files have not changed since download."""

from pyspark.sql import DataFrame

from gridcrest.session import materialize
from gridcrest.sources.warehouse import FINGERPRINTS, Warehouse

_FILE_KEY_COLUMNS = ["feed", "file_path"]


def verify_files(warehouse: Warehouse, fingerprints: DataFrame) -> DataFrame:
    """Compare each file with its first recorded fingerprint and return a ``status``: new, unchanged, changed or missing.

    New files are recorded. Existing records are never overwritten, so a changed file is reported until it is restored.
    """
    current = materialize(
        fingerprints.select(*_FILE_KEY_COLUMNS, "size_bytes", "sha256")
    )
    with warehouse.transaction():
        if warehouse.has(FINGERPRINTS):
            recorded = warehouse.read(FINGERPRINTS)
            warehouse.merge(
                FINGERPRINTS,
                recorded.limit(0),
                current.join(recorded, _FILE_KEY_COLUMNS, "left_anti"),
            )
        else:
            recorded = warehouse.replace(FINGERPRINTS, current).limit(0)
    return current.join(
        recorded.selectExpr(*_FILE_KEY_COLUMNS, "sha256 AS recorded_sha256"),
        _FILE_KEY_COLUMNS,
        "full",
    ).selectExpr(
        *_FILE_KEY_COLUMNS,
        """CASE WHEN recorded_sha256 IS NULL THEN 'new'
                WHEN sha256 IS NULL THEN 'missing'
                WHEN sha256 = recorded_sha256 THEN 'unchanged'
                ELSE 'changed' END AS status""",
        "size_bytes",
        "sha256",
        "recorded_sha256",
    )
