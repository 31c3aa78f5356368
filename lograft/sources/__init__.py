"""Sources: tables, text files, CSV word files, archives and topics."""
