-- uses: load_audit
SELECT * FROM load_audit
