"""Writers: change sets, versioned tables, per-item files and exports."""
