"""Build and publish data marts from master data and ERP documents."""
