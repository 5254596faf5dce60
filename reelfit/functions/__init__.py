"""Pure, lazy column expressions that are evaluated in the JVM."""
