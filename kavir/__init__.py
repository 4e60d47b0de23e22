"""kavir: Spark-native analytics jobs for payments, statistics, text, catalogue and image data.

Every operator is a plain ``DataFrame -> DataFrame`` function built on the DataFrame,
Structured Streaming or MLlib APIs, so Catalyst plans it and the cluster runs it.
"""

from kavir.session import prepare, work_dir

__all__ = ["prepare", "work_dir"]
