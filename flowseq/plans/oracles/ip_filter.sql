-- Packets with an IPv4 layer.
SELECT * FROM packet_log WHERE ip_version = 4
