"""Limit driver memory usage when broadcasting and collecting large arrays.

Each transfer leaves several temporary copies. The JVM grows its heap instead of garbage collecting them and retains
freed native buffers, so a long-running fit would otherwise hold many times the memory it needs.
"""

import threading
import time
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# Smaller transfers produce too little garbage to justify a GC.
LARGE_TRANSFER_BYTES = 4 << 20
# Maximum fraction of wall-clock time spent on cleanup.
_CLEANUP_TIME_FRACTION = 0.05
_lock, _next_clean_up = threading.Lock(), 0.0


def heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM."""
    return spark._jvm.Runtime.getRuntime().maxMemory()


def _trim_native_heap(spark: SparkSession) -> None:
    """Run `jcmd System.trim_native_heap` via JMX, on JVMs that support it.

    Uses reflection because Py4J can only invoke it through the public `MBeanServer` interface.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    param_types = new_array(jvm.Class, 4)
    args = new_array(jvm.Object, 4)
    class_names = (
        "javax.management.ObjectName",
        "java.lang.String",
        "[Ljava.lang.Object;",
        "[Ljava.lang.String;",
    )
    for idx, class_name in enumerate(class_names):
        param_types[idx] = jvm.Class.forName(class_name)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    method = jvm.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", param_types
    )
    method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )


def release_transfer_memory(spark: SparkSession, transferred_bytes: int) -> None:
    """Release unused driver memory to the OS after a large broadcast or collect."""
    global _next_clean_up
    if transferred_bytes < LARGE_TRANSFER_BYTES:
        return
    with _lock:
        pa.default_memory_pool().release_unused()
        if (start := time.monotonic()) >= _next_clean_up:
            spark._jvm.System.gc()
            with suppress(Py4JError):
                _trim_native_heap(spark)
            _next_clean_up = start + (time.monotonic() - start) / _CLEANUP_TIME_FRACTION
