"""Naming conventions for files, datasets and regions, and video id validation."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    regexp_count,
    replace,
    substring,
    url_decode,
)

# A dataset is stored as <dataset>.csv. The first two characters of its name are the region code. Each
# region's categories are listed in <region>_category_id.json.
DATASET_SUFFIX = ".csv"
REGION_LENGTH = 2
CATEGORY_SUFFIX = "_category_id.json"

VIDEO_ID_LENGTH = 11


def extract_region(name: Column | str) -> Column:
    """Return the region of a dataset or file name."""
    return substring(name, 1, REGION_LENGTH)


def extract_dataset(file_name: Column | str) -> Column:
    """Extract the dataset name from a file name ending in ``.csv``."""
    return left(file_name, length(file_name) - len(DATASET_SUFFIX))


def category_file_name(name: Column | str) -> Column:
    """Return the category file name for a dataset or file name."""
    return concat(extract_region(name), lit(CATEGORY_SUFFIX))


def source_file_name() -> Column:
    """Return the decoded name of a row's source file. Spark reports it percent-encoded."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def is_direct_child_of(folder: str) -> Column:
    """Return whether a row's source file is directly in a fully qualified folder. This prunes whole files.

    Readers list folders recursively and apply this filter. Otherwise, partition discovery would treat a
    subfolder such as ``year=2023`` as a partition and ignore its sibling files.
    """
    depth = len(re.findall("/+", f"{folder}/"))
    return regexp_count("_metadata.file_path", lit("/+")) == depth


def is_valid_video_id(video_id: Column | str) -> Column:
    """Return whether a video id has the expected length, to detect ids corrupted during export."""
    return length(video_id) == VIDEO_ID_LENGTH
