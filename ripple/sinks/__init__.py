"""Writers: files, JDBC upserts, key-value stores, search indexes and topics."""
