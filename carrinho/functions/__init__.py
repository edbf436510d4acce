"""Column expressions shared by the jobs (all JVM-side unless noted)."""
