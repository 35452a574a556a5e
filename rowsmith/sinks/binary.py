"""Binary sinks: block-compressed Hadoop SequenceFiles of (int, text) pairs.

There is no DataFrame writer for SequenceFiles, so the pairs cross to the RDD API at
this edge only; keys and values are computed by DataFrame operations before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SEQUENCE_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
TEXT = "org.apache.hadoop.io.Text"
DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def write_sequence_file(pairs: DataFrame, path: str, key: str = "key", value: str = "value",
                        codec: str = DEFAULT_CODEC) -> None:
    """Write (int key, text value) rows as a block-compressed SequenceFile folder."""
    conf = {
        "mapreduce.output.fileoutputformat.compress": "true",
        "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
        "mapreduce.output.fileoutputformat.compress.codec": codec,
        "mapreduce.output.fileoutputformat.outputdir": path,
    }
    rdd = pairs.select(key, value).rdd.map(lambda r: (int(r[0]), r[1] if r[1] is not None else ""))
    rdd.saveAsNewAPIHadoopFile(path, SEQUENCE_OUTPUT_FORMAT, keyClass=INT_WRITABLE, valueClass=TEXT, conf=conf)
