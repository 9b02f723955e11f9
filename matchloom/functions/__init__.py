"""Column expressions that clean and cast scraped values. All of them run in the JVM."""
