"""Column expressions. All run in the JVM and behave identically with ANSI mode on or off."""
