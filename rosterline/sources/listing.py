"""List the files under a directory once, keeping the paths in the JVM regardless of how many there are."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.java_collections import JavaList
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.session import setting
from rosterline.sources.spreading import task_count

# Hadoop's checksummed local file system cannot open file names containing a colon, as timestamped keys do.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_FILE_STATUS_GETTER = (
    "org.apache.spark.sql.execution.datasources.FileStatusWithMetadata::fileStatus"
)
_URI_GETTERS = (
    "org.apache.hadoop.fs.FileStatus::getPath",
    "org.apache.hadoop.fs.Path::toUri",
    "java.net.URI::toString",
)


def scan(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read ``folder`` recursively in the format ``source``, skipping names that start with ``_`` or ``.``."""
    return spark.read.load(
        folder, source, recursiveFileLookup=True, **RAW_LOCAL_FS_OPTIONS
    )


def scan_each(spark: SparkSession, files: DataFrame, source: str) -> DataFrame:
    """Read the paths in the ``object_key`` column, a subset of a :class:`FileListing`, in the format ``source``."""
    paths = getattr(files.select("object_key")._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).collect()
    reader = spark.read.format(source).options(
        __globPaths__=False, recursiveFileLookup=True, **RAW_LOCAL_FS_OPTIONS
    )
    # Cap listing parallelism: by default Spark would launch one task per path to get its size.
    cores = str(spark.sparkContext.defaultParallelism)
    with setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    ):
        return DataFrame(reader._jreader.load(paths), spark)


def decoded(uri: Column) -> Column:
    """Percent-decode a file URI and normalize ``file:///`` to ``file:/``."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"\A(\w+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )


@dataclass(frozen=True)
class FileListing:
    """A list of file URIs. Unlike a scan, it includes zero-byte files."""

    spark: SparkSession
    uris: JavaList

    @classmethod
    def of_scan(cls, files: DataFrame) -> FileListing:
        jvm = files.sparkSession._jvm
        uris = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(
            jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles())
        )
        return cls(files.sparkSession, jvm.java.util.ArrayList(uris))

    @classmethod
    def skipped_by(cls, files: DataFrame) -> FileListing:
        """Return the empty files that a scan lists but skips, without listing storage again."""
        spark = files.sparkSession
        java = spark._jvm.java
        as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
        file_index = files._jdf.logicalPlan().relation().location()
        no_filters = spark._jvm.PythonUtils.toSeq([])
        skipped = java.util.ArrayList(as_java(file_index.allFiles()))
        for partition_dir in as_java(file_index.listFiles(no_filters, no_filters)):
            scanned = _map_in_jvm(
                spark, as_java(partition_dir.files()), _FILE_STATUS_GETTER
            )
            skipped.removeAll(java.util.HashSet(scanned))
        return cls(spark, _map_in_jvm(spark, skipped, *_URI_GETTERS))

    def __len__(self) -> int:
        return self.uris.size()

    def without(self, pattern: str) -> FileListing:
        """Return the files whose URI does not match the regular expression ``pattern``."""
        java = self.spark._jvm.java
        remaining_uris = java.util.ArrayList(self.uris)
        remaining_uris.removeIf(java.util.regex.Pattern.compile(pattern).asPredicate())
        return FileListing(self.spark, remaining_uris)

    def rows(self) -> DataFrame:
        """Return one row per file, with its path as ``object_key``."""
        string_encoder = self.spark._jvm.org.apache.spark.sql.Encoders.STRING()
        uris_rdd = self.spark.sparkContext._jsc.parallelize(
            self.uris, task_count(len(self))
        ).rdd()
        uris_df = DataFrame(
            self.spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF(),
            self.spark,
        )
        return uris_df.select(decoded(F.col("value")).alias("object_key"))


def _map_in_jvm(spark: SparkSession, items: JavaList, *getters: str) -> JavaList:
    """Map each ``Class::method`` getter over ``items`` in order, inside the JVM to avoid a Py4J call per item."""
    java = spark._jvm.java
    class_for_name = spark._jvm.py4j.reflection.ReflectionUtil.classForName
    results = java.util.ArrayList(items)
    operator_class = class_for_name("java.util.function.UnaryOperator")
    for getter in getters:
        class_name, method = getter.split("::")
        handle = java.lang.invoke.MethodHandles.publicLookup().unreflect(
            class_for_name(class_name).getMethod(method, None)
        )
        results.replaceAll(
            java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
                operator_class, handle
            )
        )
    return results
