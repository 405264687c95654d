"""Sources and sinks: registry tables, command bodies, JSON export, snapshot refresh."""
