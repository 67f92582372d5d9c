"""Readers and writers for input tables, landed files, coding rules, warehouse tables and exports."""
