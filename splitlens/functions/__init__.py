"""Column expressions shared by the operators. All of them are built-in
Spark expressions, so they run inside the JVM under whole-stage codegen."""
