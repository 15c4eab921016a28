SELECT f.arquivo AS arquivo_origem, count(l.arquivo_origem) AS qtd_linhas
FROM fatura_arquivos f LEFT JOIN fatura_linhas l ON l.arquivo_origem = f.arquivo
GROUP BY f.arquivo
