"""Sources and sinks: tables, raw extract lines, stacked lookup files, writers."""
