"""The four input tables of a migration, found by name in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from widekey.functions.expressions import load_catalog
from widekey.sources.tables import Source, read_attributes, read_catalog, read_mapping, read_target


@dataclass(frozen=True)
class InputPaths:
    """Where the crosswalk, the attribute rows, the profile target and the field
    catalog are found: Parquet paths, file tables of other formats or relational
    tables, in any mix."""

    mapping: Source
    attributes: Source
    profiles: Source
    catalog: Source

    @classmethod
    def in_folder(cls, folder: str) -> "InputPaths":
        folder = folder.rstrip("/")
        return cls(
            mapping=f"{folder}/legacy_users.parquet",
            attributes=f"{folder}/profile_fields.parquet",
            profiles=f"{folder}/work_profiles.parquet",
            catalog=f"{folder}/field_catalog.parquet",
        )


@dataclass(frozen=True)
class Inputs:
    """The inputs read under their declared schemas.  ``catalog`` also holds the
    rows of ``fields``, unless they are too many for plain dictionaries."""

    paths: InputPaths
    mapping: DataFrame
    attributes: DataFrame
    profiles: DataFrame
    fields: DataFrame
    catalog: list | None

    @property
    def routing(self) -> dict[int, str]:
        """Live routing: field id -> target column, for fields that have one."""
        if self.catalog is None:
            return dict(self.fields.where("target_col IS NOT NULL").select("field_id", "target_col").collect())
        return {fid: col for fid, _, col in self.catalog if col is not None}

    @property
    def names(self) -> dict[int, str] | DataFrame:
        """Field id -> attribute name for every catalog field: a dictionary, or a
        table (field_id, attr_name) if the catalog is large."""
        if self.catalog is None:
            return self.fields.select("field_id", "attr_name")
        return {fid: name for fid, name, _ in self.catalog}


def load_inputs(spark: SparkSession, folder: str | InputPaths) -> Inputs:
    """The inputs in ``folder``, or wherever an ``InputPaths`` says."""
    paths = folder if isinstance(folder, InputPaths) else InputPaths.in_folder(folder)
    fields = read_catalog(spark, paths.catalog)
    return Inputs(
        paths=paths,
        mapping=read_mapping(spark, paths.mapping),
        attributes=read_attributes(spark, paths.attributes),
        profiles=read_target(spark, paths.profiles),
        fields=fields,
        catalog=load_catalog(fields),
    )
