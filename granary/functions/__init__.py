"""Column expressions shared by the operators; all run inside the JVM except
the WKB helpers in :mod:`granary.functions.geometry`."""
