"""Shared CLI options, each defined by a type and its help text."""

from datetime import datetime
from typing import Annotated

FeedSource = Annotated[
    str, "Parquet frames, or lines:<folder> for text files with one frame per line"
]
TopicAddress = Annotated[str, "a folder, or kafka://host:port/name"]
ServingDir = Annotated[str, "the serving table's folder"]
StandDir = Annotated[str, "the folder of the stand's text table"]
CatalogName = Annotated[str, "the table's name in the catalog, as database.table"]
LakeDir = Annotated[str, "the raw lake's folder"]
LegacyLayout = Annotated[
    bool, "the lake has plain YYYY/MM folders and times in nanoseconds"
]
TargetDir = Annotated[str, "the folder that holds the result"]
RejectsDir = Annotated[str, "the folder for rows that are set aside"]
CheckpointDir = Annotated[str, "the folder that holds the job's progress"]
RootDir = Annotated[str, "the folder for all of the flow's tables and progress"]

AsOf = Annotated[
    datetime, "the end of the period, in UTC unless it has an offset (default: now)"
]
PeriodHours = Annotated[int, "the length of the period"]
TriggerInterval = Annotated[float, "seconds from one micro-batch to the next"]
BlockSize = Annotated[
    int,
    "the most rows in a stored block; it also bounds the size of a micro-batch (default: large)",
]
Strict = Annotated[bool, "fail on a faulty row instead of setting it aside"]
OnStand = Annotated[bool, "the input belongs to the stand"]
FreshStart = Annotated[bool, "recreate the table and read the feed from its beginning"]
