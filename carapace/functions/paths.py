"""Bronze chunk file names: ``species/YYYY/MM/DD/raw_page_NNN.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CHUNK_SIZE = 1000


def chunk_number(position: Column | str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> Column:
    """1-based chunk of a record at 0-based position ``position``."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.floor(p / F.lit(chunk_size)) + 1).cast("int")


def day_folder(species_key: Column | str, day: Column | str) -> Column:
    """Relative path of the folder that holds a species' chunks of one run day."""
    sk = F.col(species_key) if isinstance(species_key, str) else species_key
    d = F.col(day) if isinstance(day, str) else day
    return F.concat(sk, F.lit("/"), F.date_format(d, "yyyy/MM/dd"))


def chunk_path(species_key: Column | str, day: Column | str, chunk: Column | str) -> Column:
    """Relative path of a chunk file; the number is zero-padded to 3 digits or more."""
    k = F.col(chunk) if isinstance(chunk, str) else chunk
    return F.concat(
        day_folder(species_key, day),
        F.lit("/raw_page_"),
        F.format_string("%03d", k.cast("int")),
        F.lit(".json"),
    )
