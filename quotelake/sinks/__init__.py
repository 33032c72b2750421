"""Writers: raw snapshot files, leaf upserts of the published table and registrations."""
