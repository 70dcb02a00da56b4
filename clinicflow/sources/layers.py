"""Layer storage: where bronze, silver and gold tables live and how they are published.

Gold and the audit table live at fixed locations below the store's root and are replaced (or
appended) in place. So is bronze, which holds its rows by the batch that landed them.

Silver is written to a new version folder on each run and becomes current only after its gate
passes, so a failed gate never exposes failing rows, and readers of the version before are not
disturbed. A version either holds the whole table, or only the parts of it that a run rewrote:
rows are dealt to parts by a hash of their key, and the version's marker says in which version
folder every part is found. A new session finds the current version again from the folder names.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.settings import APPOINTMENTS, PipelineSettings
from clinicflow.sources.tables import ensure_namespace, forget_table, register_table, save_table, write_parquet
from clinicflow.storage import exists, list_dirs, read_text, write_text

CURRENT_MARKER = "_PUBLISHED"
#: Landing batch of a bronze row, and part of a silver row.
BATCH, PART = "batch_number", "part"
#: True on rows that are stored for later runs and are not part of the table; such rows and this
#: column, with others that start alike, are never shown to readers.
HIDDEN = "_kept_hidden"


def visible(rows: DataFrame) -> DataFrame:
    """The rows and columns of a stored table that readers see."""
    if HIDDEN in rows.columns:
        rows = rows.where(~F.coalesce(HIDDEN, F.lit(False)))  # parts written earlier may lack it
    return rows.select(*[c for c in rows.columns if not c.startswith("_kept_") and c != PART])


@dataclass
class LayerStore:
    spark: SparkSession
    root: str
    settings: PipelineSettings = APPOINTMENTS

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def db(self, layer: str) -> str:
        return {"bronze": self.settings.bronze_db, "silver": self.settings.silver_db, "gold": self.settings.gold_db}[layer]

    def name(self, layer: str, table: str) -> str:
        return f"{self.db(layer)}.{table}"

    def ensure_namespaces(self) -> None:
        for layer in ("bronze", "silver", "gold"):
            ensure_namespace(self.spark, self.db(layer), f"{self.root}/{layer}")

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite", partition_by=(), **metrics) -> dict:
        """Replace (or append to) a fixed-location table; returns observed metrics."""
        self.ensure_namespaces()
        return save_table(df, self.name(layer, table), self.location(layer, table), mode, tuple(partition_by), **metrics)

    # Tables by batch (bronze).
    def replace_batches(self, df: DataFrame, layer: str, table: str, **metrics) -> dict:
        """Replace all batches of a table by one, with number 1."""
        self.ensure_namespaces()
        rows, location = df.withColumn(BATCH, F.lit(1)), self.location(layer, table)
        written = write_parquet(rows, location, partition_by=(BATCH,), **metrics)
        if not written["rows"]:  # no batch folder, thus no file that tells the columns
            write_parquet(rows, location)
        register_table(self.spark, self.name(layer, table), location)
        return written

    def write_batch(self, df: DataFrame, layer: str, table: str, batch: int, **metrics) -> dict:
        """Write one numbered batch of a table. Writing it again replaces it."""
        self.ensure_namespaces()
        written = write_parquet(df, f"{self.location(layer, table)}/{BATCH}={batch}", **metrics)
        register_table(self.spark, self.name(layer, table), self.location(layer, table))
        return written

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.location(layer, table))

    # Versioned tables (silver): write a version, gate it, then publish it.
    def version_location(self, layer: str, table: str, version: str) -> str:
        return f"{self.location(layer, table)}/version={version}"

    def write_version(self, df: DataFrame, layer: str, table: str, version: str, partition_by=(), **metrics) -> dict:
        """Write an unpublished version folder; returns observed metrics."""
        return write_parquet(df, self.version_location(layer, table, version), "overwrite", tuple(partition_by), **metrics)

    def read_version(self, layer: str, table: str, version: str) -> DataFrame:
        return visible(self.spark.read.parquet(self.version_location(layer, table, version)))

    def publish_version(self, layer: str, table: str, version: str, parts: Iterable[int] | None = None, **notes) -> None:
        """Make ``version`` the current one: mark its folder and point the catalog at it.

        With ``parts``, the version holds only these, and the others stay as they are. ``notes``
        are kept with the version, see :meth:`notes`.
        """
        found = None
        if parts is not None:
            new = {int(v.split("=")[1]) for v in list_dirs(self.spark, self.version_location(layer, table, version)) if v.startswith(PART)}
            stay = {p: v for p, v in (self.parts(layer, table) or {}).items() if p not in set(parts)}
            found = stay | dict.fromkeys(new, version)
        marker = f"{self.version_location(layer, table, version)}/{CURRENT_MARKER}"
        write_text(self.spark, marker, json.dumps({"parts": found, "notes": notes}))
        self._show_current(layer, table)

    def _show_current(self, layer: str, table: str) -> None:
        """Point the catalog name at the current version: a table, or a view over its folders."""
        self.ensure_namespaces()
        name, folders = self.name(layer, table), self._folders(layer, table)
        if list(folders.values()) == [None]:
            register_table(self.spark, name, next(iter(folders)))
            return
        selects = []
        for folder, parts in folders.items():
            held = self.spark.read.parquet(folder).columns
            shown = [f"`{c}`" if c in held else f"CAST(NULL AS {t}) AS `{c}`" for c, t in self.read_current(layer, table).dtypes]
            rows = f"{PART} IN ({', '.join(map(str, parts))})" + (f" AND NOT {HIDDEN}" if HIDDEN in held else "")
            selects.append(f"SELECT {', '.join(shown)} FROM parquet.`{folder}` WHERE {rows}")
        forget_table(self.spark, name)
        self.spark.sql(f"CREATE VIEW {name} AS {' UNION ALL '.join(selects)}")

    def current_version_location(self, layer: str, table: str) -> str | None:
        """The newest published version folder, found from the folder names."""
        versions = [v for v in list_dirs(self.spark, self.location(layer, table)) if v.startswith("version=")]
        for v in sorted(versions, reverse=True):
            loc = f"{self.location(layer, table)}/{v}"
            if exists(self.spark, f"{loc}/{CURRENT_MARKER}"):
                return loc
        return None

    def _marker(self, layer: str, table: str) -> dict:
        loc = self.current_version_location(layer, table)
        text = read_text(self.spark, f"{loc}/{CURRENT_MARKER}") if loc else ""
        return json.loads(text or "{}")

    def notes(self, layer: str, table: str) -> dict:
        """What was noted when the current version was published."""
        return self._marker(layer, table).get("notes", {})

    def parts(self, layer: str, table: str) -> dict[int, str] | None:
        """The version that holds each part of the current table; None if it isn't split."""
        found = self._marker(layer, table).get("parts")
        return None if found is None else {int(part): version for part, version in found.items()}

    def _folders(self, layer: str, table: str) -> dict[str, list[int] | None]:
        """Version folders of the current table, with the parts to read there (None: all)."""
        parts = self.parts(layer, table)
        if parts is None:
            return {self.current_version_location(layer, table): None}
        folders = defaultdict(list)
        for part, version in sorted(parts.items()):
            folders[self.version_location(layer, table, version)].append(part)
        return dict(folders)

    def read_stored(self, layer: str, table: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The current table as stored, hidden rows and columns included, or some parts of it."""
        if self.current_version_location(layer, table) is None:
            raise FileNotFoundError(f"no published version of {self.name(layer, table)}")
        wanted = None if parts is None else set(parts)
        out = None
        for folder, held in self._folders(layer, table).items():
            rows = self.spark.read.parquet(folder)
            if held is not None:
                rows = rows.where(F.col(PART).isin([p for p in held if wanted is None or p in wanted]))
            out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
        return out

    def read_current(self, layer: str, table: str) -> DataFrame:
        return visible(self.read_stored(layer, table))
