"""Column expressions that run entirely in the JVM, with no I/O or shuffles."""
