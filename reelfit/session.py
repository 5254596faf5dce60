"""SparkSession setup with defaults tuned for the jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # A single job overflows the default codegen cache, and later jobs reuse most of its classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Ratings compress to a few bytes per row, so even small files benefit from being split.
    "spark.sql.files.openCostInBytes": str(1 << 20),
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INVOKE_PARAMETER_TYPES = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("reelfit").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def trim_driver_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the operating system.

    Planning many distinct queries causes heavy JIT compilation, and the allocator retains the
    compiler's working memory. That memory is off-heap but counts toward the container's limit.
    Equivalent to ``jcmd System.trim_native_heap``; a no-op on JVMs without that command.
    """
    jvm, lang = spark._jvm, spark._jvm.java.lang

    def to_java_array(element_type, *values):
        java_array = spark.sparkContext._gateway.new_array(element_type, len(values))
        for i, value in enumerate(values):
            java_array[i] = value
        return java_array

    with suppress(Py4JError):
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args = (
            mbean_name,
            "systemTrimNativeHeap",
            to_java_array(lang.Object),
            to_java_array(lang.String),
        )
        # Use reflection: the implementation class isn't exported, so Py4J can't call it directly.
        parameter_types = to_java_array(
            lang.Class, *map(lang.Class.forName, _INVOKE_PARAMETER_TYPES)
        )
        invoke_method = lang.Class.forName("javax.management.MBeanServer").getMethod(
            "invoke", parameter_types
        )
        mbean_server = lang.management.ManagementFactory.getPlatformMBeanServer()
        invoke_method.invoke(mbean_server, to_java_array(lang.Object, *invoke_args))
