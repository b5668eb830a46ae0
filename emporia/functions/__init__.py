"""Column-expression helpers built from native Spark functions.

Everything here returns a ``Column`` and stays inside whole-stage codegen: no
Python UDFs.
"""
