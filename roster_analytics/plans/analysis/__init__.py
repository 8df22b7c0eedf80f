"""Follow-up analyses of the report by party, province, district and ballot position."""
