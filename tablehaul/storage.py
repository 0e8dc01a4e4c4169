"""Storage options of tables, such as ``compresstype=zlib``, and how a destination rewrites them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablehaul.functions.columns import any_of, evaluate_once, apply_name_mapping

# Parquet codec for each compression type. Parquet has built-in run-length encoding, so rle_type needs no codec.
CODECS = {
    "compresstype=none": "none",
    "compresstype=quicklz": "snappy",
    "compresstype=rle_type": "none",
    "compresstype=zlib": "gzip",
    "compresstype=zstd": "zstd",
}


def parse_options(text: str) -> tuple[str, ...]:
    return tuple(option for token in text.split(",") if (option := token.strip(" ")))


def get_storage_codec(options: Sequence[str]) -> str | None:
    return next((CODECS[option] for option in options if option in CODECS), None)


def get_file_codec(path: str) -> str:
    """Infer the compression codec of a Spark-written Parquet file from its name."""
    return {"gz": "gzip", "snappy": "snappy", "zstd": "zstd"}.get(
        path.split(".")[-2], "none"
    )


@dataclass(frozen=True)
class StorageRules:
    """Rules for rewriting storage options for a destination.

    Options named in ``dropped`` are always removed; those in ``dropped_with`` are removed if the mapped option is also
    present. The ``replaced`` mapping is then applied. All other options are unchanged, and order is preserved.
    """

    dropped: tuple[str, ...] = ()
    dropped_with: Mapping[str, str] = field(default_factory=dict)
    replaced: Mapping[str, str] = field(default_factory=dict)

    def apply(self, options: Sequence[str]) -> tuple[str, ...]:
        dropped_names = [
            *self.dropped,
            *(name for name, other in self.dropped_with.items() if other in options),
        ]
        retained = (
            option
            for option in options
            if not any(option.startswith(f"{name}=") for name in dropped_names)
        )
        return tuple(self.replaced.get(option, option) for option in retained)

    def apply_to_text(self, text: Column) -> Column:
        """Apply the same rules as `apply` to a column of comma-separated options. Return null if none remain."""

        def rewrite_options(options: Column) -> Column:
            def is_dropped(option: Column) -> Column:
                unconditional = [option.startswith(f"{name}=") for name in self.dropped]
                rules = self.dropped_with.items()
                conditional = [
                    option.startswith(f"{name}=") & F.array_contains(options, other)
                    for name, other in rules
                ]
                return any_of([option == "", *unconditional, *conditional])

            retained = F.filter(options, lambda option: ~is_dropped(option))
            return F.array_join(
                F.transform(
                    retained, lambda option: apply_name_mapping(option, self.replaced)
                ),
                ", ",
            )

        return F.nullif(
            evaluate_once(
                F.transform(F.split(text, ","), lambda token: F.trim(token)),
                rewrite_options,
            ),
            F.lit(""),
        )


# Append-only tables have no fill factor.
STANDARD_STORAGE = StorageRules(dropped_with={"fillfactor": "appendonly=true"})

# For destinations where all tables are append-only, zstd replaces older compression types, and there is no block size.
ZSTD_STORAGE = StorageRules(
    dropped=("blocksize",),
    dropped_with=STANDARD_STORAGE.dropped_with,
    replaced={
        "appendonly=false": "appendonly=true",
        "compresstype=quicklz": "compresstype=zstd",
        "compresstype=zlib": "compresstype=zstd",
    },
)
